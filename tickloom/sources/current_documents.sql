-- The newest document of each symbol, time and label.
SELECT symbol, epoch_us(event_time) AS t, window_label, zscore_price, count(*) OVER key AS copies
FROM zscore_documents
WHERE symbol IS NOT NULL AND event_time IS NOT NULL
WINDOW key AS (PARTITION BY symbol, event_time, window_label)
QUALIFY doc_id = max(doc_id) OVER key
