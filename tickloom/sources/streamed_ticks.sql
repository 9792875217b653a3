-- The tick topic's valid ticks.
SELECT msg_offset, logged, symbol, t, price
FROM tick_payloads
WHERE symbol IS NOT NULL AND t IS NOT NULL AND isfinite(price) AND price > 0
