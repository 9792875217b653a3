SELECT symbol, price, strftime(make_timestamp(t), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time
FROM polls
WHERE is_tick
