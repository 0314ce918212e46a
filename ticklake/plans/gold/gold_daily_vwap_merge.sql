SELECT symbol, trade_date, count(*) AS ticks, sum(traded)::BIGINT AS volume, sum(price * traded) AS turnover,
       turnover / nullif(sum(traded), 0) AS vwap, count(DISTINCT received_at::DATE)::INTEGER AS loads,
       max(received_at::DATE) AS last_load
FROM trades
GROUP BY symbol, trade_date
