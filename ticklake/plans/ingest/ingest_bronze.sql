-- Without ingested_at, which is the time of the run.
SELECT kafka_partition, kafka_offset, kafka_timestamp, event_id, nullif(schema_version, '') AS schema_version,
       symbol, price, volume, bid, ask, nullif(exchange, '') AS exchange, event_timestamp, producer_id,
       analyst_rating, market_cap_billions, 'spark-streaming-v1' AS job_tag, batch_id
FROM messages
