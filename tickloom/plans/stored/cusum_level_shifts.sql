WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t) AS number
    FROM current_scores WHERE window_label = '5m'),
sums AS (
    SELECT DISTINCT symbol, 0::BIGINT AS number, NULL::BIGINT AS t, 0::DOUBLE AS up,
           0::DOUBLE AS down, 0::BIGINT AS seen
    FROM numbered
    UNION ALL
    SELECT k.symbol, k.number, k.t, greatest(0, IF(alarm, 0, up) + z - 0.5),
           greatest(0, IF(alarm, 0, down) - z - 0.5), IF(alarm, 0, seen) + 1
    FROM (SELECT *, round(greatest(up, down), 6) > 5 AS alarm FROM sums) s
    JOIN numbered k ON k.symbol = s.symbol AND k.number = s.number + 1)
SELECT symbol, make_timestamp(t) AS event_time, IF(up > down, 'up', 'down') AS direction,
       greatest(up, down) AS cusum, seen AS score_count
FROM sums
WHERE round(cusum, 6) > 5
