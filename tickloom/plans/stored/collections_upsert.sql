WITH incoming AS (
    SELECT * FROM score_entries
    WHERE symbol IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, t, window_label ORDER BY msg_offset DESC, position DESC) = 1)
SELECT symbol, make_timestamp(t) AS event_time, window_label,
       IF(msg_offset IS NULL, s.zscore_price, i.zscore_price) AS zscore_price,
       CASE WHEN msg_offset IS NULL THEN 'kept' WHEN copies IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM current_documents s FULL JOIN incoming i USING (symbol, t, window_label)
WHERE window_label IN (SELECT window_label FROM horizons)
