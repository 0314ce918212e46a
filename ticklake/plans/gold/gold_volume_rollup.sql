WITH levels AS (
    SELECT (3 - bit_count(grouping(exchange, trade_date, symbol)))::INTEGER AS depth, exchange, trade_date, symbol,
           count(*) AS ticks, coalesce(sum(volume), 0)::BIGINT AS volume
    FROM trades
    WHERE exchange IS NOT NULL
    GROUP BY ROLLUP (exchange, trade_date, symbol)
    HAVING ticks > 0
)
SELECT c.*, c.volume / nullif(p.volume, 0) AS share
FROM levels c
LEFT JOIN levels p ON p.depth = c.depth - 1 AND (p.depth < 1 OR p.exchange = c.exchange)
                  AND (p.depth < 2 OR p.trade_date = c.trade_date)
