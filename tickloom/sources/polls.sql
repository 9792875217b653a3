-- All poll responses. is_tick says whether one gave the tick in symbol, price and t.
SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS body,
       json_extract_string(body, '$.symbol') AS symbol,
       TRY_CAST(regexp_extract(json_extract_string(body, '$.price'), '^[-+.\deE]+$') AS DOUBLE)
           AS price,
       epoch_us(requested_at) // 100000 * 100000 AS t,
       coalesce(http_status = 200 AND symbol IS NOT NULL AND isfinite(price), false) AS is_tick
FROM poll_responses
