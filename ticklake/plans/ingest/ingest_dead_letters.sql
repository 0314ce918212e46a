-- Without rejected_at, which is the time of the run.
SELECT kafka_partition, kafka_offset, kafka_timestamp, event_id, schema_version, symbol, price, volume, bid, ask,
       exchange, event_timestamp, producer_id, analyst_rating, market_cap_billions,
       'null or invalid symbol/price' AS reason
FROM messages
WHERE NOT is_valid
