-- Every raw message with its typed tick and the silver filter's verdict.
SELECT *, coalesce(symbol IS NOT NULL AND isfinite(price) AND price > 0, false) AS is_valid
FROM envelopes
LEFT JOIN (
    SELECT arrival, list(name) AS names,
           max(text) FILTER (name = 'event_id') AS event_id,
           max(text) FILTER (name = 'schema_version') AS schema_version,
           max(text) FILTER (name = 'symbol') AS symbol,
           max(number) FILTER (name = 'price') AS price,
           max(try_cast(text AS BIGINT))
               FILTER (name = 'volume' AND kind = 'number' AND regexp_full_match(text, '-?\d+')) AS volume,
           max(number) FILTER (name = 'bid') AS bid,
           max(number) FILTER (name = 'ask') AS ask,
           max(text) FILTER (name = 'exchange') AS exchange,
           max(text) FILTER (name = 'event_timestamp') AS event_timestamp,
           max(text) FILTER (name = 'producer_id') AS producer_id,
           max(text) FILTER (name = 'analyst_rating') AS analyst_rating,
           max(number) FILTER (name = 'market_cap_billions') AS market_cap_billions,
           max(kind) FILTER (name = 'price') AS price_kind,
           max(spelt_number) FILTER (name = 'price') AS spelt_price
    FROM payload_fields
    GROUP BY arrival
) USING (arrival)
