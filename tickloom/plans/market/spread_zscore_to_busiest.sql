WITH closes AS (
    SELECT symbol, t // 10000000 + 1 AS e, last(price ORDER BY t, tick_id) AS close
    FROM archived_ticks GROUP BY ALL),
spreads AS (
    SELECT a.symbol, e, b.symbol AS leader, ln(a.close / b.close) AS spread
    FROM closes a JOIN closes b USING (e)
    WHERE a.symbol <> b.symbol AND b.symbol = (
        SELECT symbol FROM archived_ticks GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1))
SELECT symbol, make_timestamp(e * 10000000) AS window_end, leader, spread,
       CASE WHEN count(*) OVER past >= 10 AND stddev_samp(spread) OVER past >= 1e-9
            THEN (spread - avg(spread) OVER past) / stddev_samp(spread) OVER past END AS zscore
FROM spreads
WINDOW past AS (PARTITION BY symbol ORDER BY e RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING)
