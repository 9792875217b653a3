-- All tick messages. price is null unless it is an unquoted number.
SELECT *, CASE WHEN json_type(body, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               THEN json_extract(body, '$.price')::DOUBLE END AS price
FROM payloads
WHERE stage = 'tick'
