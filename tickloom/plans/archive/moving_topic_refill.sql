SELECT symbol, make_timestamp(e) AS window_end, position, window_label, mean AS avg_price,
       coalesce(deviation, -1) AS std_price,
       CASE WHEN deviation IS NULL
            THEN 'Warning: not enough data for window ' || window_label END AS warning
FROM archive_windows JOIN horizons USING (window_label)
QUALIFY min(position) OVER (PARTITION BY symbol, e) = 1
