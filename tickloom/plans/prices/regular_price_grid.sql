SELECT symbol, make_timestamp(second) AS grid_time, tick_id, price, (second - t) / 1e6 AS age_s
FROM (SELECT *, (t // 1000000 + unnest(generate_series(0, 30))) * 1000000 AS second
      FROM archived_ticks)
WHERE t <= second AND t > second - 30000000
QUALIFY row_number() OVER (PARTITION BY symbol, second ORDER BY t DESC, tick_id DESC) = 1
