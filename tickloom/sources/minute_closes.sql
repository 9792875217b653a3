-- Each symbol's last archived price in each minute.
SELECT symbol, t // 60000000 AS minute, last(price ORDER BY t, tick_id) AS close
FROM archived_ticks
GROUP BY ALL
