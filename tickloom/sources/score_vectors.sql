-- The current scores of each symbol and time, side by side.
SELECT symbol, t, count(*) AS scores,
       max(z) FILTER (window_label = '30s') AS z_30s,
       max(z) FILTER (window_label = '1m') AS z_1m,
       max(z) FILTER (window_label = '5m') AS z_5m,
       max(z) FILTER (window_label = '15m') AS z_15m,
       max(z) FILTER (window_label = '30m') AS z_30m,
       max(z) FILTER (window_label = '1h') AS z_1h
FROM current_scores JOIN horizons USING (window_label)
GROUP BY symbol, t
