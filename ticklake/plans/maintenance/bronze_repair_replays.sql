SELECT batch_id, count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_after,
       count(*) FILTER (ingested_at > kept_at) AS removed_replays,
       count(*) FILTER (place > 1 AND ingested_at = kept_at) AS removed_copies
FROM (SELECT *, row_number() OVER message AS place, min(ingested_at) OVER message AS kept_at
      FROM bronze_ticks
      WINDOW message AS (PARTITION BY kafka_partition, kafka_offset, kafka_timestamp ORDER BY ingested_at))
GROUP BY batch_id
