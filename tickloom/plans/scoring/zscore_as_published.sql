WITH chosen AS (
    SELECT k.*, m.t AS e, m.msg_offset AS moving_offset
    FROM streamed_ticks k
    LEFT JOIN (SELECT * FROM moving_payloads WHERE len(entries) > 0) m
           ON m.symbol = k.symbol AND m.t BETWEEN k.t - 120000000 AND k.t AND m.logged <= k.logged
    QUALIFY row_number() OVER (PARTITION BY k.msg_offset ORDER BY m.t DESC, m.msg_offset DESC) = 1)
SELECT msg_offset, symbol, make_timestamp(t) AS event_time, make_timestamp(e) AS window_end,
       moving_offset,
       max(z) FILTER (window_label = '30s') AS z_30s,
       max(z) FILTER (window_label = '1m') AS z_1m,
       max(z) FILTER (window_label = '5m') AS z_5m,
       max(z) FILTER (window_label = '15m') AS z_15m,
       max(z) FILTER (window_label = '30m') AS z_30m,
       max(z) FILTER (window_label = '1h') AS z_1h
FROM (SELECT c.*, window_label,
             CASE WHEN std_price > 0 THEN (price - avg_price) / std_price END AS z
      FROM chosen c LEFT JOIN first_entries f ON f.msg_offset = c.moving_offset)
GROUP BY ALL
