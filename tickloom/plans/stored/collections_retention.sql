WITH judged AS (
    SELECT *, epoch_us(event_time) AS t,
           coalesce(t < epoch_us(TIMESTAMP '2024-09-04 00:00:00'), false) AS expired,
           CASE WHEN doc_id = max(doc_id) OVER (PARTITION BY symbol, event_time, window_label)
                     AND isfinite(zscore_price) THEN zscore_price END AS z
    FROM zscore_documents)
SELECT 'kept' AS tier, window_label, symbol, make_timestamp(t) AS event_time, doc_id, zscore_price
FROM judged
WHERE NOT expired
UNION ALL BY NAME
SELECT 'summary' AS tier, window_label, symbol,
       make_timestamp(t // 3600000000 * 3600000000) AS event_time, count(*) AS document_count,
       count(z) AS score_count, favg(z) AS mean_zscore, stddev_samp(z) AS std_zscore,
       min(z) AS min_zscore, max(z) AS max_zscore
FROM judged
WHERE expired
GROUP BY window_label, symbol, t // 3600000000
