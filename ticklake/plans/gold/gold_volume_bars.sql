SELECT symbol, trade_date, ((so_far - traded) // 100000 + 1)::BIGINT AS bar_no,
       min(event_ts) AS started_at, max(event_ts) AS ended_at,
       first(price ORDER BY event_ts, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_ts, tick_id) AS close_price, count(*) AS ticks, sum(traded)::BIGINT AS volume,
       sum(price * traded) / nullif(sum(traded), 0) AS vwap
FROM (SELECT *, sum(traded) OVER (PARTITION BY symbol, trade_date ORDER BY event_ts, tick_id) AS so_far FROM trades)
GROUP BY symbol, trade_date, bar_no
