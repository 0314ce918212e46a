WITH commits AS (
    SELECT DISTINCT consumer, batch_id, kafka_partition, next_offset,
           make_timestamp(epoch_us(committed_at)) AS committed_at
    FROM checkpoint_offsets
    WHERE committed_at IS NOT NULL
)
SELECT c.*, max(m.kafka_offset + 1) FILTER (m.kafka_timestamp <= c.committed_at) AS end_offset,
       greatest(end_offset - c.next_offset, 0) AS offset_lag,
       greatest(epoch_us(c.committed_at)
                - arg_min(epoch_us(m.kafka_timestamp), m.kafka_offset) FILTER (m.kafka_offset >= c.next_offset),
                0) / 1e6 AS lag_seconds
FROM commits c
LEFT JOIN envelopes m ON m.kafka_partition = c.kafka_partition
GROUP BY c.consumer, c.batch_id, c.kafka_partition, c.next_offset, c.committed_at
