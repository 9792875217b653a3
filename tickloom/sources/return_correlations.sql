-- The correlation of one-minute returns for all pairs with 20 shared minutes and no constant side.
WITH returns AS (
    SELECT a.symbol, a.minute, ln(a.close / b.close) AS r
    FROM minute_closes a JOIN minute_closes b ON b.symbol = a.symbol AND b.minute = a.minute - 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
       corr(a.r, b.r) AS correlation
FROM returns a JOIN returns b ON a.minute = b.minute AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
