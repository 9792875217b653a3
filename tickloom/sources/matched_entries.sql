-- Each tick message with each entry of the statistics messages of its symbol and instant.
SELECT k.msg_offset AS tick_offset, e.msg_offset AS moving_offset, position, symbol, t,
       k.logged AS tick_logged, e.logged AS moving_logged, window_label, avg_price, std_price,
       CASE WHEN isfinite(k.price) THEN k.price END AS price
FROM tick_payloads k JOIN moving_entries e USING (symbol, t)
