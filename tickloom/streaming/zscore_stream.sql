SELECT symbol, make_timestamp(t) AS event_time, window_label,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price END AS zscore_price,
       (count(*) OVER (PARTITION BY symbol, t))::INTEGER AS entry_count
FROM matched_entries
WHERE t + 120000000 <= (SELECT max(t) FROM tick_payloads WHERE symbol IS NOT NULL)
  AND t + 120000000 <= (SELECT max(t) FROM moving_payloads)
