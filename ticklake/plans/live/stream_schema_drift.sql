WITH firsts AS (
    SELECT name, min(arrival) AS arrival, count(*) FILTER (arrival > 0) AS present
    FROM (SELECT name, arrival FROM payload_fields UNION ALL SELECT name, 0 FROM tick_names WHERE in_baseline)
    GROUP BY name
)
SELECT name AS field_name, dense_rank() OVER (ORDER BY f.arrival) AS version_id, kafka_partition, kafka_offset,
       kafka_timestamp AS first_at, present,
       (SELECT count(*) FROM messages m
        WHERE m.payload IS NOT NULL AND m.arrival > f.arrival AND f.name <> 'event_id'
          AND f.name NOT IN coalesce(m.names, [])) AS removals
FROM firsts f
LEFT JOIN envelopes e ON e.arrival = f.arrival
