SELECT make_timestamp(t) AS event_time, window_label, IF(z > 0, 'high', 'low') AS side,
       scored_symbols, count(*) AS extreme_symbols, avg(z) AS mean_zscore,
       list(symbol ORDER BY abs(z) DESC, symbol)[1:3] AS leaders
FROM (SELECT *, count(*) OVER (PARTITION BY t, window_label) AS scored_symbols FROM current_scores)
WHERE abs(z) >= 2
GROUP BY t, window_label, side, scored_symbols
HAVING count(*) >= 3 AND 5 * count(*) >= scored_symbols
