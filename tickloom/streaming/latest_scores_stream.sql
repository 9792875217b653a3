SELECT symbol, window_label, make_timestamp(t) AS event_time, msg_offset, zscore_price,
       count(*) OVER (PARTITION BY symbol, window_label) AS scores_seen
FROM score_entries
WHERE symbol IS NOT NULL AND t IS NOT NULL AND isfinite(zscore_price)
QUALIFY row_number() OVER (
    PARTITION BY symbol, window_label ORDER BY t DESC, msg_offset DESC, position DESC) = 1
