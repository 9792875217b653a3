SELECT symbol, make_timestamp(t) AS event_time, first(price ORDER BY origin, id) AS price,
       min(origin) AS source, count(*) AS copies, make_timestamp(t)::DATE AS event_date
FROM (SELECT symbol, t, price, 'archive' AS origin, tick_id AS id FROM archived_ticks
      UNION ALL SELECT symbol, t, price, 'topic', msg_offset FROM streamed_ticks)
GROUP BY symbol, t
