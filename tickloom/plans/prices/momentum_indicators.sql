WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, t // 60000000 AS minute, last(price ORDER BY t, tick_id) AS close,
           max(price) AS high, min(price) AS low,
           row_number() OVER (PARTITION BY symbol ORDER BY minute) AS number
    FROM archived_ticks
    GROUP BY symbol, minute),
averages AS (
    SELECT symbol, minute, number, close, close AS fast, close AS slow, 0::DOUBLE AS signal,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss, NULL::DOUBLE AS atr
    FROM bars WHERE number = 1
    UNION ALL
    SELECT symbol, minute, number, close, fast, slow, signal + 2 / 10 * (fast - slow - signal),
           coalesce(gain + (rise - gain) / 14, rise), coalesce(loss + (fall - loss) / 14, fall),
           coalesce(atr + (width - atr) / 14, width)
    FROM (SELECT b.*, a.fast + 2 / 13 * (b.close - a.fast) AS fast,
                 a.slow + 2 / 27 * (b.close - a.slow) AS slow, signal, gain, loss, atr,
                 greatest(b.close - a.close, 0) AS rise, greatest(a.close - b.close, 0) AS fall,
                 greatest(high, a.close) - least(low, a.close) AS width
          FROM averages a JOIN bars b ON b.symbol = a.symbol AND b.number = a.number + 1))
SELECT symbol, make_timestamp(minute * 60000000) AS minute_start, close AS close_price,
       fast - slow AS macd, signal AS macd_signal, 100 * gain / nullif(gain + loss, 0) AS rsi, atr
FROM averages
