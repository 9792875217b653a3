SELECT k.symbol, make_timestamp(e) AS event_time, window_label,
       CASE WHEN deviation > 0 AND isfinite(price)
            THEN (price - mean) / deviation END AS zscore_price
FROM price_ticks k JOIN archive_windows w ON w.symbol = k.symbol AND e = epoch_us(k.event_time)
QUALIFY bool_or(window_label = '30s') OVER (PARTITION BY tick_id)
