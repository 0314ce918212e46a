SELECT symbol, exchange, tick_id, event_ts, price, volume, bid, ask,
       count(*) OVER (PARTITION BY symbol, exchange) AS ticks
FROM trades
QUALIFY row_number() OVER (PARTITION BY symbol, exchange ORDER BY event_ts DESC, tick_id DESC) = 1
