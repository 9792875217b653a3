WITH RECURSIVE steps AS MATERIALIZED (
    SELECT tick_id, symbol, t, price, higher.id AS successor FROM archive_moves),
climbs AS (
    SELECT tick_id, symbol, t AS start, tick_id AS reached, 0 AS hops, t, price, successor
    FROM steps
    UNION ALL
    SELECT c.tick_id, c.symbol, start, s.tick_id, hops + 1, s.t, s.price, s.successor
    FROM climbs c JOIN steps s ON s.tick_id = c.successor)
SELECT tick_id, symbol, reached AS peak_tick_id, hops, price AS peak_price,
       (t - start) / 1e6 AS climb_s
FROM climbs
WHERE successor IS NULL
