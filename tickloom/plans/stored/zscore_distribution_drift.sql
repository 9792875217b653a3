WITH live AS (
    SELECT window_label, symbol, zscore_price AS z FROM score_entries
    WHERE symbol IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, t, window_label
                               ORDER BY msg_offset DESC, position DESC) = 1),
sides AS (
    SELECT window_label, unnest([symbol, NULL]) AS symbol, z, 1 AS is_stored
    FROM current_scores JOIN horizons USING (window_label)
    UNION ALL
    SELECT window_label, unnest([symbol, NULL]), z, 0 FROM live WHERE isfinite(z)),
gaps AS (
    SELECT *, sum(is_stored) OVER so_far / nullif(sum(is_stored) OVER whole, 0)
              - sum(1 - is_stored) OVER so_far / nullif(sum(1 - is_stored) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY window_label, symbol),
           so_far AS (PARTITION BY window_label, symbol ORDER BY z))
SELECT window_label, symbol, sum(is_stored)::BIGINT AS stored_count,
       sum(1 - is_stored)::BIGINT AS live_count, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY ALL
