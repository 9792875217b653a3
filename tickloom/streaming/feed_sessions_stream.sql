SELECT symbol, make_timestamp(min(t)) AS first_time, make_timestamp(max(t)) AS last_time,
       count(*) AS tick_count, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, count(*) FILTER (step > 30000000) OVER (PARTITION BY symbol ORDER BY t) AS session
      FROM (SELECT *, t - lag(t) OVER (PARTITION BY symbol ORDER BY t) AS step FROM streamed_ticks))
GROUP BY symbol, session
HAVING max(t) <= (SELECT max(t) - 40000000 FROM streamed_ticks)
