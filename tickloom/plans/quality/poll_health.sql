SELECT requested_symbol, make_timestamp(t // 60000000 * 60000000) AS minute_start,
       count(*) AS polls,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT is_tick) AS bad_bodies,
       count(*) FILTER (is_tick) AS ticks,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT ON (poll_id) * FROM polls)
GROUP BY ALL
