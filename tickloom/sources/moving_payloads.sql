-- The statistics messages that have a symbol and a time.
SELECT msg_offset, logged, symbol, t, json_extract(body, '$.windows[*]') AS entries
FROM payloads
WHERE stage = 'moving' AND symbol IS NOT NULL AND t IS NOT NULL
