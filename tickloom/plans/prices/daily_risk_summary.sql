WITH days AS (
    SELECT symbol, day, count(*) AS tick_count, first(price ORDER BY t, tick_id) AS open_price,
           last(price ORDER BY t, tick_id) AS close_price, max(1 - price / peak) AS max_drawdown
    FROM (SELECT *, (t // 60000000 + 420) // 1440 AS day,
                 max(price) OVER (PARTITION BY symbol, day ORDER BY t, tick_id) AS peak
          FROM archived_ticks)
    GROUP BY ALL),
volatility AS (
    SELECT a.symbol, (a.minute + 420) // 1440 AS day,
           sqrt(sum(ln(a.close / b.close) ** 2)) AS realised_vol
    FROM minute_closes a JOIN minute_closes b ON b.symbol = a.symbol AND b.minute = a.minute - 1
    WHERE (a.minute + 420) % 1440 > 0
    GROUP BY ALL)
SELECT symbol, DATE '1970-01-01' + day::INTEGER AS local_date, tick_count, open_price, close_price,
       realised_vol, max_drawdown
FROM days LEFT JOIN volatility USING (symbol, day)
