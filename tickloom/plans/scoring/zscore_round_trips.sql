WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t, tick_id) AS number
    FROM archive_scores WHERE window_label = '5m'),
linked AS MATERIALIZED (
    SELECT *, min(number) FILTER (abs(z) >= 2) OVER later AS next_signal,
           IF(z < 0, min(number) FILTER (z >= 0) OVER later, min(number) FILTER (z <= 0) OVER later)
               AS closed_by
    FROM numbered
    WINDOW later AS (
        PARTITION BY symbol ORDER BY number ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
openings AS (
    SELECT symbol, min(number) AS number FROM linked WHERE abs(z) >= 2 GROUP BY symbol
    UNION ALL
    SELECT x.symbol, x.next_signal
    FROM openings JOIN linked o USING (symbol, number)
    JOIN linked x ON x.symbol = o.symbol AND x.number = o.closed_by)
SELECT o.tick_id AS entry_tick_id, o.symbol, IF(o.z < 0, 'long', 'short') AS side,
       make_timestamp(o.t) AS entry_time, o.price AS entry_price, x.tick_id AS exit_tick_id,
       make_timestamp(x.t) AS exit_time, x.price AS exit_price,
       IF(o.z < 0, 1, -1) * 10000 * (x.price / o.price - 1) AS return_bp
FROM openings JOIN linked o USING (symbol, number)
LEFT JOIN linked x ON x.symbol = o.symbol AND x.number = o.closed_by
