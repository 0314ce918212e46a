-- The log return of each symbol's closing mid price per half hour.
SELECT symbol, half_hour, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY half_hour)) AS log_return
FROM (SELECT symbol, time_bucket(INTERVAL 30 MINUTE, event_ts) AS half_hour,
             last((bid + ask) / 2 ORDER BY event_ts, tick_id) AS close
      FROM history
      WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND has_quote
      GROUP BY ALL)
