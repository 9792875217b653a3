SELECT symbol, window_label, make_timestamp(t // span * span) AS bar_start,
       first(price ORDER BY t, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY t, tick_id) AS close_price,
       count(*) AS tick_count, favg(price) AS avg_price
FROM archived_ticks JOIN horizons ON true
GROUP BY ALL
