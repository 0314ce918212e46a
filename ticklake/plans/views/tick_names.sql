-- The names of the tick fields, and whether they belong to the baseline.
SELECT unnest(['event_id', 'schema_version', 'symbol', 'price', 'volume', 'bid', 'ask', 'exchange',
               'event_timestamp', 'producer_id']) AS name, true AS in_baseline
UNION ALL
SELECT unnest(['analyst_rating', 'market_cap_billions']), false
