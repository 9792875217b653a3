WITH runs AS (
    SELECT *, IF(logged < epoch_us(TIMESTAMP '2024-09-04 12:00:00'), 1, 2) AS run
    FROM streamed_ticks),
counted AS (
    SELECT *, t // 10000000 * 10000000 + ahead AS e,
           IF(e <= (SELECT max(t) - 10000000 FROM runs WHERE run = 1), 1, 2) AS closed_in_run
    FROM runs JOIN window_offsets ON true)
SELECT symbol, make_timestamp(e) AS window_end, window_label, closed_in_run, count(*) AS tick_count,
       favg(price) AS avg_price,
       CASE WHEN count(*) = 1 THEN -1 WHEN min(price) = max(price) THEN 0
            ELSE stddev_samp(price) END AS std_price
FROM counted
WHERE run <= closed_in_run AND e <= (SELECT max(t) - 10000000 FROM runs)
GROUP BY symbol, e, position, window_label, closed_in_run
QUALIFY min(position) OVER (PARTITION BY symbol, e) = 1
