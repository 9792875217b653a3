SELECT DISTINCT symbol, make_timestamp(t) AS event_time, price FROM streamed_ticks
