SELECT tick_id, symbol, event_ts, price,
       avg(price) OVER (PARTITION BY symbol ORDER BY event_ts, tick_id ROWS 19 PRECEDING) AS avg_20_ticks,
       count(*) OVER five_minutes AS ticks_5m, avg(price) OVER five_minutes AS avg_5m
FROM trades
WINDOW five_minutes AS (PARTITION BY symbol ORDER BY event_ts RANGE INTERVAL 5 MINUTE PRECEDING)
