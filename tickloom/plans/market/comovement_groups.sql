WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM return_correlations WHERE correlation >= 0.5),
reachable AS (
    SELECT symbol, symbol AS member FROM archived_ticks
    UNION
    SELECT r.symbol, other FROM reachable r JOIN links l ON l.symbol = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS link_count
FROM reachable r
GROUP BY symbol
