SELECT event_id, 'v2' AS schema_version, symbol, price, volume, bid, ask, exchange, event_timestamp,
       'stock-feed-v2' AS producer_id, analyst_rating,
       CASE WHEN isfinite(market_cap_billions) THEN market_cap_billions END AS market_cap_billions,
       msg_key, 12 AS field_count
FROM published
LEFT JOIN (SELECT * FROM symbol_ratings
           WHERE effective_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY effective_at DESC, rating_id DESC) = 1)
USING (symbol)
