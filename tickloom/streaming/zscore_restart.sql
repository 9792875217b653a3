WITH restart AS (SELECT epoch_us(TIMESTAMP '2024-09-04 12:00:00') AS cut),
fronts AS (
    SELECT max(t) FILTER (logged < cut) AS first_front, max(t) AS second_front
    FROM payloads JOIN restart ON true
    WHERE stage IN ('tick', 'moving') AND symbol IS NOT NULL
    GROUP BY stage),
marks AS (
    SELECT CASE WHEN count(first_front) = 2 THEN min(first_front) - 120000000 END AS first_mark,
           min(second_front) - 120000000 AS second_mark
    FROM fronts)
SELECT symbol, make_timestamp(t) AS event_time, window_label,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price END AS zscore_price,
       IF(t <= first_mark, 1, 2) AS published_in_run
FROM matched_entries JOIN marks ON true JOIN restart ON true
WHERE t <= second_mark AND (published_in_run = 2 OR greatest(tick_logged, moving_logged) < cut)
