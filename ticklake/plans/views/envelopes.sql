-- Every raw message with its UTC time, its batch, and its payload if that is a JSON object.
WITH texts AS MATERIALIZED (
    SELECT *, try(decode(msg_value)) AS text FROM raw_events
), documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS document FROM texts
)
SELECT kafka_partition, kafka_offset, msg_key, msg_value,
       make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
       make_timestamp(epoch_us(kafka_timestamp))::DATE AS arrival_date,
       floor(epoch_us(kafka_timestamp) / 10000000)::BIGINT AS batch_id,
       row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS arrival,
       CASE WHEN json_type(document) = 'OBJECT' THEN document END AS payload
FROM documents
