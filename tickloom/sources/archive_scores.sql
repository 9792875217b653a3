-- Each archived tick's rounded score and its band, for every horizon in which it has one.
SELECT k.*, window_label, round((price - mean) / deviation, 6) AS z,
       least(greatest(floor(z), -4), 3)::INTEGER AS band
FROM archived_ticks k JOIN archive_windows w ON w.symbol = k.symbol AND e = t // 10000000 * 10000000
WHERE deviation > 0
