SELECT symbol, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS ticks,
       avg(price) AS avg_price, min(price) AS low_price, max(price) AS high_price
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start FROM trades)
GROUP BY symbol, window_start
