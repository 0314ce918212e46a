WITH RECURSIVE strong AS (
    SELECT symbol_a, symbol_b FROM return_pairs WHERE windows >= 10 AND correlation >= 0.7
), links(symbol, other) AS (
    SELECT symbol_a, symbol_b FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong
), reached(symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM half_hour_returns
    UNION
    SELECT r.symbol, l.other FROM reached r JOIN links l ON l.symbol = r.other
)
SELECT symbol, (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS links, min(other) AS group_id,
       count(*) AS group_size
FROM reached r
GROUP BY symbol
