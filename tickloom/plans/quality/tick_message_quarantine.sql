SELECT msg_offset,
       CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price'
            WHEN NOT isfinite(price) OR price <= 0 THEN 'bad_price'
            WHEN time_text IS NULL THEN 'no_time'
            WHEN t IS NULL THEN 'bad_time' END AS reason,
       msg_value
FROM tick_payloads
WHERE reason IS NOT NULL
