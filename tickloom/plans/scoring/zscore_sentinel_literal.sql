SELECT tick_offset, moving_offset, position, symbol, make_timestamp(t) AS event_time, window_label,
       (price - avg_price) / nullif(std_price, 0) AS zscore_price,
       coalesce(avg_price = -1 OR std_price = -1, false) AS from_marker
FROM matched_entries
