SELECT symbol, make_timestamp(t) AS event_time, z_30s, z_1m, z_5m, z_15m, z_30m, z_1h,
       len([z FOR z IN [z_30s, z_1m, z_5m, z_15m, z_30m, z_1h] IF z >= 2])::INTEGER AS high_count,
       len([z FOR z IN [z_30s, z_1m, z_5m, z_15m, z_30m, z_1h] IF z <= -2])::INTEGER AS low_count,
       CASE WHEN high_count = 6 THEN 'all_high' WHEN low_count = 6 THEN 'all_low'
            WHEN high_count > 0 AND low_count > 0 THEN 'mixed'
            WHEN high_count > 0 THEN 'some_high' WHEN low_count > 0 THEN 'some_low'
            ELSE 'calm' END AS verdict
FROM score_vectors
