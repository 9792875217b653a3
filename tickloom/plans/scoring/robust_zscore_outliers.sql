WITH bucketed AS (SELECT *, t // 300000000 AS bucket FROM archived_ticks),
centres AS (
    SELECT symbol, bucket, n, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS median_price
    FROM (SELECT symbol, bucket, count(*) AS n, list_sort(list(price)) AS sorted
          FROM bucketed GROUP BY ALL)),
spreads AS (
    SELECT symbol, bucket, n, median_price, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS mad
    FROM (SELECT symbol, bucket, n, median_price,
                 list_sort(list(abs(price - median_price))) AS sorted
          FROM bucketed JOIN centres USING (symbol, bucket) GROUP BY ALL))
SELECT tick_id, symbol, make_timestamp(t) AS event_time, price, median_price, mad,
       0.6745 * (price - median_price) / mad AS robust_z
FROM bucketed JOIN spreads USING (symbol, bucket)
WHERE n >= 5 AND mad > 0 AND abs(robust_z) > 3.5
