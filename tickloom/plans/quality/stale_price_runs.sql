WITH marked AS (
    SELECT *, price = lag(price) OVER w AND t - lag(t) OVER w <= 30000000 AS continues
    FROM archived_ticks WINDOW w AS (PARTITION BY symbol ORDER BY t, tick_id)),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY symbol ORDER BY t, tick_id) AS run
    FROM marked)
SELECT first(tick_id ORDER BY t, tick_id) AS first_tick_id, symbol, price,
       make_timestamp(min(t)) AS run_start, make_timestamp(max(t)) AS run_end,
       count(*) AS tick_count
FROM numbered
GROUP BY symbol, run, price
HAVING max(t) - min(t) >= 30000000
