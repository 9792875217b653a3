-- The messages of all three topics. body is null unless the payload is a JSON object.
SELECT stage, msg_offset, msg_value, epoch_us(logged_at) AS logged,
       CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
            THEN msg_value END AS body,
       json_extract_string(body, '$.symbol') AS symbol,
       json_extract_string(body, time_field) AS time_text,
       CASE WHEN regexp_full_match(
                     time_text,
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)')
            THEN epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ)) END AS t
FROM (SELECT 'tick' AS stage, '$.event_time' AS time_field, msg_offset, msg_value, logged_at
      FROM tick_messages
      UNION ALL
      SELECT 'moving', '$.timestamp', msg_offset, msg_value, logged_at FROM moving_messages
      UNION ALL
      SELECT 'zscore', '$.timestamp', msg_offset, msg_value, logged_at FROM zscore_messages)
