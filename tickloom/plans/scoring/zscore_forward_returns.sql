SELECT band, lead_s, count(*) AS tick_count, count(*) FILTER (later > price) AS rose,
       count(*) FILTER (later < price) AS fell, avg(10000 * (later / price - 1)) AS avg_return_bp
FROM (SELECT *, unnest([10, 60, 300]) AS lead_s FROM archive_scores WHERE window_label = '5m') a
ASOF JOIN (SELECT symbol, t, arg_max(price, tick_id) AS later FROM archived_ticks GROUP BY ALL) b
       ON b.symbol = a.symbol AND a.t + lead_s * 1000000 >= b.t
WHERE b.t > a.t
GROUP BY ALL
