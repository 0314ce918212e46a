WITH starts AS (
    SELECT c.consumer, p.kafka_partition,
           (SELECT arg_max(next_offset, batch_id) FROM checkpoint_offsets o
            WHERE o.consumer = c.consumer AND o.kafka_partition = p.kafka_partition
              AND o.committed_at IS NOT NULL) AS start_offset
    FROM (SELECT DISTINCT consumer FROM checkpoint_offsets) c, (SELECT DISTINCT kafka_partition FROM raw_events) p
)
SELECT s.consumer, s.kafka_partition, s.start_offset, count(m.kafka_offset) AS messages,
       count(*) FILTER (m.is_valid) AS valid_messages, count(*) FILTER (NOT m.is_valid) AS rejected_messages,
       coalesce(max(m.kafka_offset) + 1, s.start_offset) AS next_offset
FROM starts s
LEFT JOIN messages m
  ON m.kafka_partition = s.kafka_partition AND (s.start_offset IS NULL OR m.kafka_offset >= s.start_offset)
GROUP BY s.consumer, s.kafka_partition, s.start_offset
