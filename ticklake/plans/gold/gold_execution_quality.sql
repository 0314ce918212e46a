WITH quoted AS (
    SELECT *, (bid + ask) / 2 AS mid FROM trades WHERE has_quote
), marks AS (
    SELECT symbol, event_ts, arg_max(mid, tick_id) AS later_mid FROM quoted GROUP BY symbol, event_ts
)
SELECT exchange, trade_date, count(*) AS trades,
       20000 * sum(volume * sign(price - mid) * (price - mid) / mid) / sum(volume) AS effective_bps,
       20000 * sum(volume * sign(price - mid) * (price - later_mid) / mid) / sum(volume) AS realised_bps,
       20000 * sum(volume * sign(price - mid) * (later_mid - mid) / mid) / sum(volume) AS impact_bps
FROM quoted q
ASOF JOIN marks m ON q.symbol = m.symbol AND q.event_ts + INTERVAL 1 MINUTE >= m.event_ts
WHERE exchange IS NOT NULL AND volume > 0 AND abs(price - mid) > price * 1e-12
GROUP BY exchange, trade_date
