SELECT symbol, exchange, trade_date, count(*) AS quotes, avg(spread) AS mean_spread,
       coalesce(sum(stood), 0)::BIGINT AS quoted_us, sum(spread * stood) / nullif(sum(stood), 0) AS weighted_spread
FROM (SELECT *, coalesce(try(round((ask - bid)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE), ask - bid) AS spread,
             lead(epoch_us(event_ts)) OVER book - epoch_us(event_ts) AS stood
      FROM history
      WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND event_ts IS NOT NULL AND has_quote AND bid <= ask
      WINDOW book AS (PARTITION BY symbol, exchange, trade_date ORDER BY event_ts, tick_id))
GROUP BY symbol, exchange, trade_date
