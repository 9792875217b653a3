SELECT symbol, make_timestamp(e) AS window_end, make_timestamp(e)::DATE AS end_date,
       max(mean) FILTER (window_label = '30s') AS avg_30s,
       coalesce(max(deviation) FILTER (window_label = '30s'), -1) AS std_30s,
       max(mean) FILTER (window_label = '1m') AS avg_1m,
       coalesce(max(deviation) FILTER (window_label = '1m'), -1) AS std_1m,
       max(mean) FILTER (window_label = '5m') AS avg_5m,
       coalesce(max(deviation) FILTER (window_label = '5m'), -1) AS std_5m,
       max(mean) FILTER (window_label = '15m') AS avg_15m,
       coalesce(max(deviation) FILTER (window_label = '15m'), -1) AS std_15m,
       max(mean) FILTER (window_label = '30m') AS avg_30m,
       coalesce(max(deviation) FILTER (window_label = '30m'), -1) AS std_30m,
       max(mean) FILTER (window_label = '1h') AS avg_1h,
       coalesce(max(deviation) FILTER (window_label = '1h'), -1) AS std_1h
FROM archive_windows
GROUP BY symbol, e
HAVING bool_or(window_label = '30s')
