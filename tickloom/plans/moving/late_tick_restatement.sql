SELECT symbol, make_timestamp(t // 10000000 * 10000000 + ahead) AS window_end, window_label,
       count(*) FILTER (NOT late) AS old_count, favg(price) FILTER (NOT late) AS old_avg,
       count(*) AS new_count, favg(price) AS new_avg,
       CASE WHEN count(*) > 1 AND min(price) = max(price) THEN 0 ELSE stddev_samp(price) END
           AS new_std
FROM (SELECT *, received - t > 10000000 AS late FROM archived_ticks) JOIN window_offsets ON true
GROUP BY symbol, window_end, window_label
HAVING bool_or(late)
