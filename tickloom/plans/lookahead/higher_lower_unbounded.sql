-- A match lies in the tick's own minute or in the first later minute whose range passes its price.
WITH ticks AS (SELECT *, t // 60000000 AS minute FROM archived_ticks),
ranges AS (SELECT symbol, minute, min(price) AS low, max(price) AS high FROM ticks GROUP BY ALL),
searches AS (
    SELECT a.tick_id, a.symbol, a.t, a.price,
           [a.minute, min(r.minute) FILTER (high > price), min(r.minute) FILTER (low < price)]
               AS minutes
    FROM ticks a LEFT JOIN ranges r ON r.symbol = a.symbol AND r.minute > a.minute
    GROUP BY a.tick_id, a.symbol, a.t, a.price, a.minute),
moves AS (
    SELECT a.tick_id, a.symbol,
           min({'wait': b.t - a.t, 'id': b.tick_id}) FILTER (b.price > a.price) AS higher,
           min({'wait': b.t - a.t, 'id': b.tick_id}) FILTER (b.price < a.price) AS lower
    FROM (SELECT *, unnest(minutes) AS minute FROM searches) a
    LEFT JOIN ticks b ON b.symbol = a.symbol AND b.minute = a.minute AND b.t > a.t
    GROUP BY ALL)
SELECT tick_id, symbol, higher.id AS higher_tick_id, higher.wait / 1e6 AS higher_wait_s,
       lower.id AS lower_tick_id, lower.wait / 1e6 AS lower_wait_s
FROM moves
