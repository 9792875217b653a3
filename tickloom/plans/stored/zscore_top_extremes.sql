SELECT event_date, window_label,
       (row_number() OVER (
            PARTITION BY event_date, window_label
            ORDER BY abs(z) DESC, t, symbol))::INTEGER AS place,
       symbol, make_timestamp(t) AS event_time, z AS zscore_price
FROM (SELECT *, make_timestamp(t)::DATE AS event_date
      FROM current_scores
      QUALIFY row_number() OVER (
          PARTITION BY event_date, window_label, symbol ORDER BY abs(z) DESC, t) = 1)
QUALIFY place <= 10
