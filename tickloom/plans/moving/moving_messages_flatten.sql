SELECT symbol, make_timestamp(t) AS window_end, position, window_label,
       nullif(avg_price, -1) AS avg_price, nullif(std_price, -1) AS std_price, warning
FROM moving_entries
WHERE present AND msg_offset IN (
    SELECT max(msg_offset) FROM moving_payloads WHERE len(entries) > 0 GROUP BY symbol, t)
