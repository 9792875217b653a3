WITH archived AS (
    SELECT symbol, epoch_us(event_time) AS t, price FROM price_ticks
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL),
cutover AS (SELECT max(t) // 10000000 * 10000000 AS moment FROM archived),
used AS (
    SELECT symbol, t, price FROM archived, cutover WHERE t < moment
    UNION ALL
    SELECT symbol, t, price FROM tick_payloads, cutover
    WHERE symbol IS NOT NULL AND t >= coalesce(moment, t)),
windows AS (
    SELECT symbol, window_label, t // 10000000 * 10000000 + ahead AS e, favg(price) AS mean,
           CASE WHEN min(price) < max(price) THEN stddev_samp(price) END AS deviation
    FROM used JOIN window_offsets ON true
    WHERE isfinite(price) AND price > 0
    GROUP BY symbol, position, window_label, e
    QUALIFY min(position) OVER (PARTITION BY symbol, e) = 1)
SELECT k.symbol, make_timestamp(t) AS event_time, window_label,
       CASE WHEN isfinite(price) THEN (price - mean) / deviation END AS zscore_price
FROM used k JOIN windows w ON w.symbol = k.symbol AND e = t
