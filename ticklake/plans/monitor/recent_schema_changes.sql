SELECT (row_number() OVER (ORDER BY id DESC))::INTEGER AS row_no, id, detected_at, event_id, change_type, field_name
FROM schema_evolution_log
QUALIFY row_no <= 50
