WITH published AS (
    SELECT symbol, t AS e, window_label, avg_price
    FROM first_entries JOIN horizons USING (window_label)
    WHERE avg_price > 0
      AND msg_offset IN (SELECT max(msg_offset) FROM moving_payloads GROUP BY symbol, t))
SELECT symbol, window_label, count(avg_price + mean) AS both_ends,
       count(*) - count(mean) AS only_published, count(*) - count(avg_price) AS only_recomputed,
       max(abs(10000 * (avg_price / mean - 1))) AS max_diff_bp
FROM published FULL JOIN streamed_windows USING (symbol, e, window_label)
GROUP BY ALL
