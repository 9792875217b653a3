WITH offsets AS (
    SELECT *, unnest(generate_series(1, hours * 60)) AS ahead
    FROM (VALUES ('2h', 2), ('6h', 6), ('24h', 24)) AS h (window_label, hours))
SELECT symbol, make_timestamp((t // 60000000 + ahead) * 60000000) AS window_end, window_label,
       count(*) AS tick_count, favg(price) AS avg_price,
       CASE WHEN count(*) > 1 AND min(price) = max(price) THEN 0 ELSE stddev_samp(price) END
           AS std_price,
       min(price) AS min_price, max(price) AS max_price
FROM archived_ticks JOIN offsets ON true
GROUP BY symbol, window_end, window_label
QUALIFY bool_or(window_label = '2h') OVER (PARTITION BY symbol, window_end)
