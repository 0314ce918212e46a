WITH texts AS MATERIALIZED (
    SELECT *, try(decode(msg_value)) AS text FROM retained_events
), documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS document FROM texts
), fields AS (
    SELECT kafka_partition, kafka_offset, f.key AS name, f.value ->> '$' AS content, f.type AS kind
    FROM documents d, json_each(CASE WHEN json_type(d.document) = 'OBJECT' THEN d.document END) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY kafka_partition, kafka_offset, f.key)
), sent AS (
    SELECT kafka_partition, kafka_offset, kafka_timestamp, max(content) FILTER (name = 'event_id') AS event_id,
           max(try_cast(content AS DOUBLE)) FILTER (name = 'price' AND kind != 'VARCHAR') AS price,
           coalesce(count(content) FILTER (name = 'symbol') = 1 AND isfinite(price) AND price > 0, false) AS is_valid
    FROM retained_events LEFT JOIN fields USING (kafka_partition, kafka_offset)
    GROUP BY kafka_partition, kafka_offset, kafka_timestamp
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_valid, epoch_us(kafka_timestamp) // 10000000, event_id
                                 ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1 AS is_first
    FROM sent
), expected AS (
    SELECT kafka_partition, kafka_offset, event_id, unnest(['bronze', 'silver', 'dlq']) AS layer,
           unnest([true, is_valid AND is_first, NOT is_valid])::BIGINT AS due
    FROM ranked
), held AS (
    SELECT 'bronze' AS layer, kafka_partition, kafka_offset, count(*) AS found FROM stored_bronze GROUP BY ALL
    UNION ALL SELECT 'silver', kafka_partition, kafka_offset, count(*) FROM stored_silver GROUP BY ALL
    UNION ALL SELECT 'dlq', kafka_partition, kafka_offset, count(*) FROM stored_dead_letters GROUP BY ALL
)
SELECT layer, kafka_partition, kafka_offset,
       CASE WHEN due IS NULL THEN 'unknown' WHEN due = 0 THEN 'misplaced' WHEN found IS NULL THEN 'lost'
            ELSE 'doubled' END AS finding,
       coalesce(due, 0) AS expected_rows, coalesce(found, 0) AS stored_rows, event_id
FROM expected
FULL JOIN held USING (layer, kafka_partition, kafka_offset)
LEFT JOIN (SELECT kafka_partition, min(kafka_offset) AS first_offset FROM sent GROUP BY ALL) USING (kafka_partition)
WHERE expected_rows != stored_rows AND kafka_offset >= coalesce(first_offset, kafka_offset)
