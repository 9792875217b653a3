SELECT msg_offset, symbol, make_timestamp(t) AS event_time, coalesce(n, 0) AS baseline_ticks,
       (price - mean) / deviation AS zscore_price
FROM streamed_ticks
LEFT JOIN (SELECT symbol, count(*) AS n, favg(price) AS mean,
                  CASE WHEN min(price) < max(price) THEN stddev_samp(price) END AS deviation
           FROM archived_ticks GROUP BY symbol) USING (symbol)
