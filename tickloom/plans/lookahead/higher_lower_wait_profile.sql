SELECT symbol, direction, within_s::INTEGER AS within_s,
       count(*) FILTER (wait > within_s - 1 AND wait <= within_s) AS matched,
       count(*) FILTER (wait > within_s OR wait IS NULL) AS still_waiting,
       count(*) FILTER (wait <= within_s) / count(*) AS share_matched
FROM (SELECT symbol, unnest(['higher', 'lower']) AS direction,
             unnest([higher.wait, lower.wait]) / 1e6 AS wait
      FROM archive_moves)
JOIN generate_series(1, 20) AS seconds (within_s) ON true
GROUP BY ALL
