-- The current documents' finite scores.
SELECT symbol, t, window_label, zscore_price AS z
FROM current_documents
WHERE isfinite(zscore_price)
