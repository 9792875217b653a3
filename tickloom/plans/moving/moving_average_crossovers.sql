WITH means AS (
    SELECT symbol, e, max(mean) FILTER (window_label = '1m') AS avg_1m,
           max(mean) FILTER (window_label = '15m') AS avg_15m,
           IF(avg_1m > avg_15m, 'up', 'down') AS direction
    FROM archive_windows
    GROUP BY symbol, e
    HAVING bool_or(window_label = '30s'))
SELECT symbol, make_timestamp(e) AS window_end, direction,
       make_timestamp(lag(e) OVER in_time) AS previous_end, avg_1m, avg_15m
FROM means
WHERE abs(avg_1m - avg_15m) > 1e-9 * avg_15m
WINDOW in_time AS (PARTITION BY symbol ORDER BY e)
QUALIFY direction <> lag(direction) OVER in_time
