WITH minutes AS (
    SELECT symbol, trade_date, date_trunc('minute', event_ts) AS minute,
           last(price ORDER BY event_ts, tick_id) AS close, max(1 - price / peak) AS drawdown
    FROM (SELECT *, max(price) OVER (PARTITION BY symbol, trade_date ORDER BY event_ts, tick_id) AS peak FROM trades)
    GROUP BY symbol, trade_date, minute
)
SELECT symbol, trade_date, count(*) AS closes, sqrt(sum(ln(close / earlier) ** 2)) AS volatility,
       max(drawdown) AS max_drawdown
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY minute) AS earlier FROM minutes)
GROUP BY symbol, trade_date
