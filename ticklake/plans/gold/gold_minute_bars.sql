SELECT symbol, date_trunc('minute', event_ts) AS minute_start, first(price ORDER BY event_ts, tick_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY event_ts, tick_id) AS close_price,
       count(*) AS ticks, sum(traded)::BIGINT AS volume, sum(price * traded) / nullif(sum(traded), 0) AS vwap
FROM trades
GROUP BY symbol, minute_start
