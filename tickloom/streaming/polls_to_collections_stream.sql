WITH windows AS (
    SELECT symbol, window_label, t // 10000000 * 10000000 + ahead AS e, favg(price) AS mean,
           CASE WHEN min(price) < max(price) THEN stddev_samp(price) END AS deviation
    FROM polls JOIN window_offsets ON true
    WHERE is_tick AND price > 0
    GROUP BY symbol, position, window_label, e
    QUALIFY min(position) OVER (PARTITION BY symbol, e) = 1)
SELECT p.symbol, make_timestamp(t) AS event_time, window_label,
       (price - mean) / deviation AS zscore_price
FROM polls p JOIN windows w ON w.symbol = p.symbol AND e = t
WHERE is_tick
