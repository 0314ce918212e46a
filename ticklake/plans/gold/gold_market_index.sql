WITH moves AS (
    SELECT symbol, trade_date, close / lag(close) OVER by_day AS growth, lag(closed_at) OVER by_day AS since
    FROM (SELECT symbol, trade_date, last(price ORDER BY event_ts, tick_id) AS close, max(event_ts) AS closed_at
          FROM trades
          GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
), weighted AS (
    SELECT trade_date, growth, market_cap_billions AS weight
    FROM moves m
    JOIN symbol_ratings r ON r.symbol = m.symbol AND epoch_us(r.effective_at) <= epoch_us(m.since)
    QUALIFY row_number() OVER (PARTITION BY m.symbol, trade_date ORDER BY effective_at DESC, rating_id DESC) = 1
)
SELECT *, 100 * product(growth) OVER (ORDER BY trade_date) AS level
FROM (SELECT trade_date, count(*) AS members, sum(weight) AS market_cap_billions,
             sum(weight * growth) / sum(weight) AS growth
      FROM weighted
      WHERE isfinite(weight) AND weight > 0
      GROUP BY ALL)
