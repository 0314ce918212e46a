SELECT symbol, date_trunc('minute', event_ts) AS minute_start, count(*) AS ticks,
       sum(greatest(volume, 0))::BIGINT AS volume,
       sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap,
       list_sum(list(sum(price)) OVER recent) / sum(count(*)) OVER recent AS moving_average
FROM silver_messages
WHERE symbol != '' AND event_ts IS NOT NULL
GROUP BY symbol, minute_start
WINDOW recent AS (PARTITION BY symbol ORDER BY minute_start RANGE INTERVAL 4 MINUTES PRECEDING)
