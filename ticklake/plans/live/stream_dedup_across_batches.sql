SELECT kafka_partition, kafka_offset, kafka_timestamp, producer_id, event_id, event_timestamp, symbol, price, volume
FROM messages
WHERE is_valid
QUALIFY event_id IS NULL OR arrival = min(arrival) OVER (PARTITION BY producer_id, event_id, event_timestamp)
