SELECT name AS field_name, kind AS json_type, count(*) AS messages,
       count(*) / (SELECT count(payload) FROM envelopes) AS share,
       min(kafka_timestamp) AS first_at, max(kafka_timestamp) AS last_at,
       name IN (SELECT name FROM tick_names) AS declared
FROM payload_fields
GROUP BY name, kind
