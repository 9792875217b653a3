SELECT make_timestamp(minute) AS minute_start,
       (row_number() OVER (
           PARTITION BY minute ORDER BY round(abs(change_bp), 6) DESC, symbol))::INTEGER AS place,
       symbol, open_price, close_price, change_bp
FROM (SELECT symbol, t // 60000000 * 60000000 AS minute,
             first(price ORDER BY t, msg_offset) AS open_price,
             last(price ORDER BY t, msg_offset) AS close_price,
             10000 * (close_price / open_price - 1) AS change_bp
      FROM streamed_ticks GROUP BY symbol, minute HAVING count(*) >= 2)
WHERE minute + 60000000 <= (SELECT max(t) - 10000000 FROM streamed_ticks)
QUALIFY place <= 5
