WITH timed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY event_ts) AS row_id
    FROM legacy_ticks
    LEFT JOIN instants USING (event_timestamp)
)
SELECT event_id, 'v2' AS schema_version, t.symbol, price, volume, bid, ask, exchange, event_timestamp,
       'stock-feed-v2' AS producer_id,
       last(r.analyst_rating ORDER BY r.effective_at, r.rating_id) AS analyst_rating,
       last(r.market_cap_billions ORDER BY r.effective_at, r.rating_id) AS market_cap_billions
FROM timed t
LEFT JOIN symbol_ratings r ON r.symbol = t.symbol AND epoch_us(r.effective_at) <= epoch_us(t.event_ts)
GROUP BY row_id, event_id, t.symbol, price, volume, bid, ask, exchange, event_timestamp
