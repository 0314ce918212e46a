WITH moves AS (
    SELECT symbol, trade_date, last(price ORDER BY event_ts, tick_id) AS close_price,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
           close_price / previous_close AS price_ratio
    FROM trades
    GROUP BY symbol, trade_date
), ranked AS (
    SELECT *, 'gainer' AS side, row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio DESC, symbol) AS place
    FROM moves WHERE price_ratio > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio, symbol)
    FROM moves WHERE price_ratio < 1
)
SELECT trade_date, side, place::INTEGER AS place, symbol, close_price, previous_close, price_ratio
FROM ranked
WHERE place <= 5
