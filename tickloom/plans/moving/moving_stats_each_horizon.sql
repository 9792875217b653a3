SELECT symbol, window_label, make_timestamp(e - span) AS window_start,
       make_timestamp(e) AS window_end, n AS tick_count, mean AS avg_price, deviation AS std_price
FROM archive_windows
