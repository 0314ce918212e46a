-- Without processed_at, which is the time of the run.
SELECT kafka_partition, kafka_offset, kafka_timestamp, batch_id, event_id, schema_version,
       nullif(symbol, '') AS symbol, price, volume, bid, ask, exchange, event_timestamp, producer_id,
       analyst_rating, market_cap_billions, spread, mid_price, event_ts
FROM silver_messages
