-- The windows of the tick topic at the ends whose 30s window holds a tick; e is the end.
SELECT symbol, position, window_label, t // 10000000 * 10000000 + ahead AS e, favg(price) AS mean,
       CASE WHEN count(*) > 1 AND min(price) = max(price) THEN 0 ELSE stddev_samp(price) END
           AS deviation
FROM streamed_ticks JOIN window_offsets ON true
GROUP BY symbol, position, window_label, e
QUALIFY min(position) OVER (PARTITION BY symbol, e) = 1
