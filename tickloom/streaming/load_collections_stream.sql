SELECT 'price-zscore-' || window_label AS collection, make_timestamp(t) AS event_time, symbol,
       window_label, zscore_price
FROM score_entries
