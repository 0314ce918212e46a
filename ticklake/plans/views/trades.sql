-- The ticks with a symbol, a time and a usable price.
SELECT *, CASE WHEN volume > 0 THEN volume ELSE 0 END AS traded
FROM history
WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND has_price
