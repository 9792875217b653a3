SELECT tick_id, symbol, make_timestamp(t) AS event_time,
       CASE WHEN min(price) OVER w30s < max(price) OVER w30s
            THEN (price - avg(price) OVER w30s) / stddev_samp(price) OVER w30s END AS z_30s,
       CASE WHEN min(price) OVER w1m < max(price) OVER w1m
            THEN (price - avg(price) OVER w1m) / stddev_samp(price) OVER w1m END AS z_1m,
       CASE WHEN min(price) OVER w5m < max(price) OVER w5m
            THEN (price - avg(price) OVER w5m) / stddev_samp(price) OVER w5m END AS z_5m,
       CASE WHEN min(price) OVER w15m < max(price) OVER w15m
            THEN (price - avg(price) OVER w15m) / stddev_samp(price) OVER w15m END AS z_15m,
       CASE WHEN min(price) OVER w30m < max(price) OVER w30m
            THEN (price - avg(price) OVER w30m) / stddev_samp(price) OVER w30m END AS z_30m,
       CASE WHEN min(price) OVER w1h < max(price) OVER w1h
            THEN (price - avg(price) OVER w1h) / stddev_samp(price) OVER w1h END AS z_1h
FROM archived_ticks
WINDOW w30s AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 30000000 PRECEDING AND 1 PRECEDING),
       w1m AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING),
       w5m AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING),
       w15m AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 900000000 PRECEDING AND 1 PRECEDING),
       w30m AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING),
       w1h AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
