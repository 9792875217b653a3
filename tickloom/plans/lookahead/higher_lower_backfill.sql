SELECT tick_id, symbol, make_timestamp(t) AS event_time,
       coalesce(higher.wait / 1e6, 20) AS higher_window, higher.id AS higher_tick_id,
       coalesce(lower.wait / 1e6, 20) AS lower_window, lower.id AS lower_tick_id
FROM archive_moves
