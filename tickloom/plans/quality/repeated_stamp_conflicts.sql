SELECT symbol, make_timestamp(t) AS event_time, count(*) AS tick_count,
       count(DISTINCT price) AS distinct_prices, min(price) AS min_price, max(price) AS max_price,
       first(price ORDER BY received, tick_id) AS first_price,
       last(price ORDER BY received, tick_id) AS last_price,
       IF(min_price = max_price, 'resent', 'conflict') AS kind, t % 10000000 = 0 AS on_grid
FROM archived_ticks
GROUP BY symbol, t
HAVING count(*) > 1
