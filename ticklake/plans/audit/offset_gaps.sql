SELECT kafka_partition, lag(kafka_offset) OVER by_offset + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - lag(kafka_offset) OVER by_offset - 1 AS missing_offsets,
       lag(kafka_timestamp) OVER by_offset AS before_at, kafka_timestamp AS after_at
FROM envelopes
WINDOW by_offset AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_offsets > 0
