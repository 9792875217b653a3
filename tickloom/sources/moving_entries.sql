-- The entries of statistics messages. A statistic is null unless it is a finite unquoted number.
SELECT * REPLACE (CASE WHEN isfinite(avg_price) THEN avg_price END AS avg_price,
                  CASE WHEN isfinite(std_price) THEN std_price END AS std_price)
FROM (SELECT msg_offset, logged, symbol, t, position::INTEGER AS position,
             coalesce(json_type(entry) = 'OBJECT', false) AS present,
             json_extract_string(entry, '$.window') AS window_label,
             CASE WHEN json_type(entry, '$.avg_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN json_extract(entry, '$.avg_price')::DOUBLE END AS avg_price,
             CASE WHEN json_type(entry, '$.std_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN json_extract(entry, '$.std_price')::DOUBLE END AS std_price,
             json_extract_string(entry, '$.warning') AS warning
      FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
            FROM moving_payloads))
