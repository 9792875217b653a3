-- The standard horizons with their lengths in microseconds.
SELECT position, window_label, seconds * 1000000::BIGINT AS span
FROM (VALUES (1, '30s', 30), (2, '1m', 60), (3, '5m', 300), (4, '15m', 900), (5, '30m', 1800),
             (6, '1h', 3600)) AS h (position, window_label, seconds)
