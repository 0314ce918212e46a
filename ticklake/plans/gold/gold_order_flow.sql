WITH moves AS (
    SELECT *, price - (bid + ask) / 2 AS off_middle,
           nullif(price - lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY event_ts, tick_id), 0) AS move
    FROM trades
), signed AS (
    SELECT *, coalesce(CASE WHEN has_quote AND abs(off_middle) > price * 1e-12 THEN off_middle END,
                       last_value(move IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY event_ts, tick_id),
                       0) AS side
    FROM moves
)
SELECT symbol, trade_date,
       coalesce(sum(traded) FILTER (side > 0), 0)::BIGINT AS buy_volume,
       coalesce(sum(traded) FILTER (side < 0), 0)::BIGINT AS sell_volume,
       coalesce(sum(traded) FILTER (side = 0), 0)::BIGINT AS unsigned_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM signed
GROUP BY symbol, trade_date
