SELECT window_label, symbol, sum(copies - 1)::BIGINT AS superseded, count(*) - count(z) AS missing,
       count(z) AS scored, avg(z) AS mean_zscore, stddev_samp(z) AS std_zscore,
       avg((abs(z) >= 1)::INTEGER) AS share_1, avg((abs(z) >= 2)::INTEGER) AS share_2,
       avg((abs(z) >= 3)::INTEGER) AS share_3
FROM (SELECT *, CASE WHEN isfinite(zscore_price) THEN zscore_price END AS z FROM current_documents)
GROUP BY window_label, ROLLUP (symbol)
