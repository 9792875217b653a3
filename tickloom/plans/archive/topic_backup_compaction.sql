SELECT topic, msg_offset, msg_key, msg_value, make_timestamp(epoch_us(logged_at)) AS logged_at,
       make_timestamp(epoch_us(logged_at) // 3600000000 * 3600000000) AS hour_start,
       CASE WHEN epoch_us(logged_at) < epoch_us(TIMESTAMP '2024-09-04 12:01:00') THEN 1 ELSE 2 END
           AS copied_in_run
FROM (SELECT 'tick' AS topic, * FROM tick_messages
      UNION ALL BY NAME SELECT 'moving' AS topic, * FROM moving_messages
      UNION ALL BY NAME SELECT 'zscore' AS topic, * FROM zscore_messages)
