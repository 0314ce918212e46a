SELECT arrival_date, producer_id,
       count(*) FILTER (schema_version = 'v1') AS labelled_v1,
       count(*) FILTER (schema_version = 'v2') AS labelled_v2,
       count(*) - labelled_v1 - labelled_v2 AS labelled_other,
       count(*) FILTER (schema_version = 'v1' AND list_has_any(names, ['analyst_rating', 'market_cap_billions'])
           OR schema_version = 'v2' AND NOT list_has_all(names, ['analyst_rating', 'market_cap_billions'])
       ) AS mislabelled,
       min(kafka_timestamp) FILTER (schema_version = 'v2') AS first_v2_at,
       max(kafka_timestamp) FILTER (schema_version = 'v1') AS last_v1_at
FROM messages
WHERE payload IS NOT NULL
GROUP BY arrival_date, producer_id
