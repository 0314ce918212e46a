WITH grid AS (
    SELECT symbol, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(event_ts)), max(event_ts),
                                          INTERVAL 5 MINUTE)) AS window_start
    FROM trades
    GROUP BY symbol, trade_date
), closes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_ts) AS traded_in, count(*) AS ticks,
           last(price ORDER BY event_ts, tick_id) AS price, max(event_ts) AS price_at
    FROM trades
    GROUP BY symbol, traded_in
)
SELECT g.symbol, window_start, CASE WHEN traded_in = window_start THEN ticks ELSE 0 END AS ticks, price, price_at,
       traded_in < window_start AS carried
FROM grid g
ASOF JOIN closes c ON c.symbol = g.symbol AND c.traded_in <= g.window_start
