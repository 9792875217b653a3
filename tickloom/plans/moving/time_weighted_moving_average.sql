WITH spans AS (
    SELECT *, least(lead(t) OVER (PARTITION BY symbol ORDER BY t), t + 30000000) AS until
    FROM (SELECT symbol, t, arg_max(price, tick_id) AS price FROM archived_ticks GROUP BY ALL)),
covered AS (
    SELECT *, least(until, e) - greatest(t, e - 300000000) AS stood
    FROM (SELECT *, (t // 10000000 + unnest(generate_series(1, 33))) * 10000000 AS e FROM spans))
SELECT symbol, make_timestamp(e) AS window_end, sum(stood) / 1e6 AS covered_s,
       sum(stood * price) / sum(stood) AS weighted_avg_price
FROM covered
WHERE stood > 0
GROUP BY ALL
