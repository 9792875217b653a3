WITH sided AS (
    SELECT *, CASE WHEN z >= 2 THEN 'high' WHEN z <= -2 THEN 'low' END AS side FROM current_scores),
marked AS (
    SELECT *, side = lag(side) OVER w AND t - lag(t) OVER w <= 10000000 AS continues
    FROM sided WINDOW w AS (PARTITION BY symbol, window_label ORDER BY t)),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY symbol, window_label ORDER BY t) AS episode
    FROM marked)
SELECT symbol, window_label,
       make_timestamp(min(t)) AS start_time, make_timestamp(max(t)) AS end_time,
       side, count(*) AS score_count, first(z ORDER BY abs(z) DESC, t) AS peak_zscore,
       make_timestamp(first(t ORDER BY abs(z) DESC, t)) AS peak_time
FROM numbered
WHERE side IS NOT NULL
GROUP BY symbol, window_label, side, episode
