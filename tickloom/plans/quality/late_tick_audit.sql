SELECT msg_offset, symbol, make_timestamp(t) AS event_time, (front - t) / 1e6 AS lateness_s,
       (count(*) FILTER (missed AND window_label = '30s'))::INTEGER AS missed_30s,
       (count(*) FILTER (missed AND window_label = '5m'))::INTEGER AS missed_5m,
       (count(*) FILTER (missed AND window_label = '1h'))::INTEGER AS missed_1h
FROM (SELECT *, t // 10000000 * 10000000 + ahead <= front - 10000000 AS missed
      FROM (SELECT *, max(t) OVER (
                ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
            FROM streamed_ticks QUALIFY front - t > 10000000)
      JOIN window_offsets ON true)
GROUP BY ALL
