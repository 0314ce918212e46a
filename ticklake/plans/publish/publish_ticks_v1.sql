SELECT event_id, 'v1' AS schema_version, symbol, price, volume, bid, ask, exchange, event_timestamp,
       'stock-feed-v1' AS producer_id, msg_key, 10 AS field_count
FROM published
