SELECT a.symbol, a.window_label, count(*) AS pair_count, regr_slope(b.z, a.z) AS slope,
       regr_intercept(b.z, a.z) AS intercept,
       CASE WHEN slope > 0 AND slope < 1 THEN 10 * ln(0.5) / ln(slope) END AS half_life_s
FROM current_scores a
JOIN current_scores b
  ON b.symbol = a.symbol AND b.window_label = a.window_label AND b.t = a.t + 10000000
GROUP BY a.symbol, a.window_label
HAVING count(*) >= 10 AND min(a.z) < max(a.z)
