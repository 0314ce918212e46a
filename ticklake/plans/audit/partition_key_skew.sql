WITH keys AS (
    SELECT arrival_date, kafka_partition, msg_key, count(*) AS uses, sum(octet_length(msg_value)) AS bytes
    FROM envelopes
    GROUP BY ALL
)
SELECT arrival_date, kafka_partition, sum(uses)::BIGINT AS messages, coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
       coalesce(sum(uses) FILTER (msg_key IS NULL), 0)::BIGINT AS null_keys, count(msg_key) AS distinct_keys,
       decode(first(msg_key ORDER BY uses DESC, msg_key) FILTER (msg_key IS NOT NULL)) AS top_key,
       coalesce(max(uses) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages,
       sum(uses) / avg(sum(uses)) OVER (PARTITION BY arrival_date) AS load_ratio
FROM keys
GROUP BY arrival_date, kafka_partition
