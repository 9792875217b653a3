SELECT delay_s, count(t) AS ticks, count(*) FILTER (t < mark) AS late_ticks,
       count(*) FILTER ((t // 10000000 + 1) * 10000000 <= mark) AS clipped_ticks,
       count(*) FILTER ((t // 10000000 + 3) * 10000000 <= mark) AS lost_ticks
FROM (SELECT *, front - delay_s * 1000000 AS mark
      FROM unnest([0, 1, 2, 5, 10, 30, 60, 120, 600]) AS delays (delay_s)
      LEFT JOIN (SELECT t, max(t) OVER (ORDER BY received, tick_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
                 FROM archived_ticks) ON true)
GROUP BY delay_s
