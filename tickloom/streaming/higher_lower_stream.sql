SELECT a.msg_offset, a.symbol, make_timestamp(a.t) AS event_time,
       coalesce(min(b.t - a.t) FILTER (b.price > a.price) / 1e6, 20) AS higher_window,
       coalesce(min(b.t - a.t) FILTER (b.price < a.price) / 1e6, 20) AS lower_window
FROM streamed_ticks a
LEFT JOIN (SELECT *, t // 20000000 - unnest([0, 1]) AS period FROM streamed_ticks) b
       ON b.symbol = a.symbol AND b.period = a.t // 20000000 AND b.t > a.t AND b.t <= a.t + 20000000
WHERE a.t < (SELECT max(t) - 30000000 FROM streamed_ticks)
GROUP BY ALL
