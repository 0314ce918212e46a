WITH quotes AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, tick_id) AS place
    FROM history
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND event_ts IS NOT NULL AND has_quote
), asked AS (
    SELECT tick_id, symbol, event_ts, place, venue
    FROM quotes
    JOIN (SELECT DISTINCT symbol, exchange AS venue FROM quotes) USING (symbol)
)
SELECT a.tick_id, a.symbol, a.event_ts, count(*)::INTEGER AS exchanges,
       max(s.bid) AS best_bid, first(venue ORDER BY s.bid DESC, venue) AS bid_exchange,
       min(s.ask) AS best_ask, first(venue ORDER BY s.ask, venue) AS ask_exchange, best_bid > best_ask AS crossed
FROM asked a
ASOF JOIN quotes s ON s.symbol = a.symbol AND s.exchange = a.venue AND s.place <= a.place
WHERE s.event_ts >= a.event_ts - INTERVAL 60 SECOND
GROUP BY a.tick_id, a.symbol, a.event_ts
