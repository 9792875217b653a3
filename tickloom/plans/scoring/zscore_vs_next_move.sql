SELECT window_label, band, count(*) AS tick_count,
       count(*) FILTER (higher.wait < coalesce(lower.wait, 20000001)) AS higher_first,
       count(*) FILTER (lower.wait < coalesce(higher.wait, 20000001)) AS lower_first,
       avg(coalesce(higher.wait, 20000000)) / 1e6 AS avg_higher_window,
       avg(coalesce(lower.wait, 20000000)) / 1e6 AS avg_lower_window
FROM archive_scores JOIN archive_moves USING (tick_id)
GROUP BY ALL
