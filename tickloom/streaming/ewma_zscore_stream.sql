WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t, msg_offset) AS number
    FROM streamed_ticks),
smoothed AS (
    SELECT msg_offset, symbol, t, number, price AS m, 0::DOUBLE AS v, NULL::DOUBLE AS z
    FROM numbered WHERE number = 1
    UNION ALL
    SELECT k.msg_offset, k.symbol, k.t, k.number, m + 0.05 * (price - m),
           0.95 * (v + 0.05 * (price - m) * (price - m)),
           CASE WHEN sqrt(v) > 1e-7 * price THEN (price - m) / sqrt(v) END
    FROM smoothed s JOIN numbered k ON k.symbol = s.symbol AND k.number = s.number + 1)
SELECT msg_offset, symbol, make_timestamp(t) AS event_time, m AS ewma_price, z AS zscore_price
FROM smoothed
