SELECT field_name, count(*) FILTER (change_type = 'NEW_FIELD') AS added,
       count(*) FILTER (change_type = 'REMOVED_FIELD') AS removed, count(DISTINCT event_id) AS event_ids,
       count(*) FILTER (change_type <> earlier) AS flips, arg_min(detected_at, id) AS first_detected_at,
       arg_max(detected_at, id) AS last_detected_at, arg_max(change_type, id) AS last_change
FROM (SELECT *, lag(change_type) OVER (PARTITION BY field_name ORDER BY id) AS earlier FROM schema_evolution_log)
GROUP BY field_name
