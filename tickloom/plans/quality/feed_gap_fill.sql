WITH gaps AS (
    SELECT symbol, t AS since, lead(t) OVER (PARTITION BY symbol ORDER BY t) AS until
    FROM streamed_ticks QUALIFY until - since > 30000000),
standby AS (
    SELECT symbol, t, arg_min(price, poll_id) AS price
    FROM polls WHERE is_tick AND price > 0 GROUP BY ALL),
filled AS (
    SELECT g.*, t, price,
           t - lag(t, 1, since) OVER (PARTITION BY g.symbol, since ORDER BY t) AS step
    FROM gaps g LEFT JOIN standby s ON s.symbol = g.symbol AND t > since AND t < until)
SELECT symbol, make_timestamp(since) AS gap_start, make_timestamp(until) AS gap_end,
       count(t) AS filled_ticks, avg(price) AS filled_avg_price,
       greatest(max(step), until - coalesce(max(t), since)) / 1e6 AS longest_left_s
FROM filled
GROUP BY symbol, since, until
