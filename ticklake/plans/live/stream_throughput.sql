SELECT date_trunc('minute', kafka_timestamp) AS minute_start, kafka_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM envelopes
GROUP BY ALL
