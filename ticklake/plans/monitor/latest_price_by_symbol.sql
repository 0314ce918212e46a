SELECT symbol, price, spread, mid_price, event_ts, kafka_timestamp, count(*) OVER (PARTITION BY symbol) AS ticks
FROM silver_messages
WHERE symbol <> ''
QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol)
