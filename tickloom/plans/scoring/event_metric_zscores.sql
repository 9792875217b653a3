WITH used AS (
    SELECT event_id, event_type, value, epoch_us(ts) // 600000000 AS slot
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND value > 0),
offsets AS (
    SELECT window_label, unnest(generate_series(1, slots)) AS ahead
    FROM (VALUES ('30m', 3), ('1h', 6), ('5h', 30), ('15h', 90), ('30h', 180), ('60h', 360))
        AS h (window_label, slots)),
windows AS (
    SELECT event_type, window_label, slot + ahead AS e, favg(value) AS avg_value,
           CASE WHEN count(*) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END
               AS std_value
    FROM used JOIN offsets ON true
    GROUP BY event_type, window_label, e
    QUALIFY bool_or(window_label = '30m') OVER (PARTITION BY event_type, e))
SELECT event_id, u.event_type, make_timestamp(e * 600000000) AS window_end, window_label, avg_value,
       std_value, (value - avg_value) / nullif(std_value, 0) AS zscore
FROM used u JOIN windows w ON w.event_type = u.event_type AND e = slot
