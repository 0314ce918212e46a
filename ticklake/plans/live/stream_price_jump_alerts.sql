SELECT tick_id, symbol, received_at, price, lag(tick_id) OVER receipt AS previous_tick_id,
       lag(price) OVER receipt AS previous_price, price / previous_price AS price_ratio
FROM trades
WINDOW receipt AS (PARTITION BY symbol ORDER BY received_at, tick_id)
QUALIFY price_ratio > 1.05 OR price_ratio < 0.95
