-- Without detected_at, which is the time of the run.
WITH objects AS (
    SELECT kafka_partition, kafka_offset, event_id, coalesce(names, []) AS carried,
           coalesce((SELECT v.names FROM named_versions v ORDER BY id DESC LIMIT 1),
                    (SELECT list(name) FROM tick_names WHERE in_baseline)) AS known
    FROM messages
    WHERE payload IS NOT NULL
), changes AS (
    SELECT *, 'NEW_FIELD' AS change_type, unnest(list_filter(carried, lambda n: n NOT IN known)) AS field_name
    FROM objects
    UNION ALL
    SELECT *, 'REMOVED_FIELD', unnest(list_filter(known, lambda n: n NOT IN carried AND n <> 'event_id'))
    FROM objects
)
SELECT kafka_partition, kafka_offset, field_name, change_type, event_id,
       json_object('type', change_type, 'field', field_name)::VARCHAR AS details
FROM changes
