SELECT tick_id, symbol, make_timestamp(t) AS event_time, make_timestamp(e) AS window_end,
       max(z) FILTER (window_label = '30s') AS z_30s,
       max(z) FILTER (window_label = '1m') AS z_1m,
       max(z) FILTER (window_label = '5m') AS z_5m,
       max(z) FILTER (window_label = '15m') AS z_15m,
       max(z) FILTER (window_label = '30m') AS z_30m,
       max(z) FILTER (window_label = '1h') AS z_1h
FROM (SELECT k.*, e, window_label, (price - mean) / nullif(deviation, 0) AS z
      FROM archived_ticks k
      JOIN archive_windows w ON w.symbol = k.symbol AND e = t // 10000000 * 10000000)
GROUP BY ALL
HAVING bool_or(window_label = '30s')
