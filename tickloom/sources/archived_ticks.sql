-- The archive's valid ticks. Here and elsewhere t is the event time in epoch microseconds.
SELECT tick_id, symbol, price, epoch_us(event_time) AS t, epoch_us(received_at) AS received
FROM price_ticks
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0
