-- Each archived tick's first higher and first lower tick within 20 s, as structs of wait and id.
SELECT a.tick_id, a.symbol, a.t, a.price,
       min({'wait': b.t - a.t, 'id': b.tick_id}) FILTER (b.price > a.price) AS higher,
       min({'wait': b.t - a.t, 'id': b.tick_id}) FILTER (b.price < a.price) AS lower
FROM archived_ticks a
LEFT JOIN (SELECT *, t // 20000000 - unnest([0, 1]) AS period FROM archived_ticks) b
       ON b.symbol = a.symbol AND b.period = a.t // 20000000 AND b.t > a.t AND b.t <= a.t + 20000000
GROUP BY ALL
