SELECT symbol, make_timestamp(t // 3600000000 * 3600000000) AS hour_start,
       count(*) FILTER (is_tick) AS ticks,
       count(*) FILTER (is_tick AND matched) AS matched_ticks,
       count(*) FILTER (is_tick AND NOT matched AND t % 10000000 = 0) AS unmatched_on_grid,
       count(*) FILTER (is_tick AND NOT matched AND t % 10000000 <> 0) AS unmatched_off_grid,
       count(*) FILTER (NOT is_tick) AS stats,
       count(*) FILTER (NOT is_tick AND NOT matched) AS unmatched_stats
FROM (SELECT symbol, t, stage = 'tick' AS is_tick,
             count(DISTINCT stage) OVER (PARTITION BY symbol, t) = 2 AS matched
      FROM payloads
      WHERE stage IN ('tick', 'moving') AND symbol IS NOT NULL AND t IS NOT NULL)
GROUP BY ALL
