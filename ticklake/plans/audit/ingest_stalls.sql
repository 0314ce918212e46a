SELECT batch_id, ingested_at, count(*) AS backlog_rows, min(kafka_timestamp) AS waiting_since,
       (epoch_us(ingested_at) - epoch_us(waiting_since)) / 1e6 AS waited_seconds
FROM (SELECT * FROM bronze QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY batch_id))
GROUP BY batch_id, ingested_at
HAVING waited_seconds > 60
