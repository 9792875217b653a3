WITH RECURSIVE breaches AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, window_label ORDER BY t, msg_offset, position) AS number
    FROM score_entries
    WHERE symbol IS NOT NULL AND t IS NOT NULL
      AND isfinite(zscore_price) AND abs(zscore_price) >= 3),
alerts AS (
    SELECT symbol, window_label, t, number FROM breaches WHERE number = 1
    UNION ALL
    SELECT symbol, window_label, min(b.t), min(b.number)
    FROM alerts a JOIN breaches b USING (symbol, window_label)
    WHERE b.t >= a.t + 300000000
    GROUP BY ALL)
SELECT symbol, window_label, make_timestamp(t) AS event_time, msg_offset, zscore_price,
       number - 1 - lag(number, 1, 0) OVER (PARTITION BY symbol, window_label ORDER BY number)
           AS suppressed_before
FROM alerts JOIN breaches USING (symbol, window_label, t, number)
