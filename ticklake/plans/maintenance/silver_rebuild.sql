SELECT batch_id, event_id, schema_version, nullif(symbol, '') AS symbol, price, volume, bid, ask, exchange,
       event_timestamp, producer_id, analyst_rating, market_cap_billions, kafka_partition, kafka_offset,
       kafka_timestamp, spread, mid_price, event_ts
FROM silver
