SELECT kafka_partition, kafka_offset, kafka_timestamp, decode(msg_key) AS msg_key, payload AS msg_value
FROM verdicts
WHERE len(errors) = 0
