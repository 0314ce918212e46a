SELECT tick_id, symbol, event_ts, price, (sum(traded) OVER so_far)::BIGINT AS running_volume,
       sum(price * traded) OVER so_far / nullif(running_volume, 0) AS running_vwap, price / running_vwap AS price_ratio
FROM trades
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY event_ts, tick_id)
