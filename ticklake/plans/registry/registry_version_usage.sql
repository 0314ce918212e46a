WITH in_use AS (
    SELECT list_sort(coalesce(names, [])) AS names, count(*) AS messages,
           min(kafka_timestamp) AS first_at, max(kafka_timestamp) AS last_at
    FROM messages
    WHERE payload IS NOT NULL
    GROUP BY 1
)
SELECT coalesce(array_to_string(names, ','), '') AS fields,
       (SELECT arg_max(version, id) FROM named_versions v WHERE v.names = in_use.names) AS version,
       messages, first_at, last_at
FROM in_use
