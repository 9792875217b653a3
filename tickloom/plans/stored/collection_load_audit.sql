SELECT window_label, make_timestamp(t // 3600000000 * 3600000000) AS hour_start,
       sum(sent)::BIGINT AS published, sum(kept)::BIGINT AS stored,
       sum(greatest(sent - kept, 0))::BIGINT AS not_loaded,
       sum(greatest(kept - sent, 0))::BIGINT AS surplus
FROM (SELECT symbol, t, window_label, coalesce(entries, 0) AS sent, coalesce(copies, 0) AS kept
      FROM (SELECT symbol, t, window_label, count(*) AS entries FROM score_entries GROUP BY ALL)
      FULL JOIN current_documents USING (symbol, t, window_label))
JOIN horizons USING (window_label)
WHERE symbol IS NOT NULL AND t IS NOT NULL
GROUP BY ALL
