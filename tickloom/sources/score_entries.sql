-- The entries of z-score messages that have a standard label.
SELECT msg_offset, symbol, t, position, json_extract_string(entry, '$.window') AS window_label,
       TRY_CAST(json_extract_string(entry, '$.zscore_price') AS DOUBLE) AS zscore_price
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
      FROM (SELECT *, json_extract(body, '$.zscores[*]') AS entries
            FROM payloads WHERE stage = 'zscore'))
WHERE window_label IN (SELECT window_label FROM horizons)
