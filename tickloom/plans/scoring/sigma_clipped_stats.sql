WITH RECURSIVE remaining AS (
    SELECT symbol, t // 3600000000 AS hour, price, 0 AS rounds FROM archived_ticks
    UNION ALL
    SELECT symbol, hour, price, rounds + 1
    FROM (SELECT *, min(price) OVER g < max(price) OVER g
                    AND round(abs(price - favg(price) OVER g) / stddev_samp(price) OVER g, 6) > 3
                        AS beyond
          FROM remaining WINDOW g AS (PARTITION BY symbol, hour))
    QUALIFY bool_or(beyond) OVER (PARTITION BY symbol, hour) AND NOT beyond)
SELECT symbol, make_timestamp(hour * 3600000000) AS hour_start,
       max(count(*)) OVER (PARTITION BY symbol, hour) AS tick_count, count(*) AS kept_count, rounds,
       favg(price) AS avg_price,
       CASE WHEN count(*) > 1 AND min(price) = max(price) THEN 0 ELSE stddev_samp(price) END
           AS std_price
FROM remaining
GROUP BY symbol, hour, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, hour)
