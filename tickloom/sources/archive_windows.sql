-- Every window that holds an archived tick; e is its end.
SELECT symbol, window_label, span, t // 10000000 * 10000000 + ahead AS e, count(*) AS n,
       favg(price) AS mean,
       CASE WHEN count(*) > 1 AND min(price) = max(price) THEN 0 ELSE stddev_samp(price) END
           AS deviation
FROM archived_ticks JOIN window_offsets ON true
GROUP BY ALL
