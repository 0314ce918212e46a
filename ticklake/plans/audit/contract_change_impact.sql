SELECT m.producer_id, t.name AS field_name, count(*) AS passing,
       count(*) FILTER (coalesce(f.kind, 'null') = 'null') AS would_fail
FROM verdicts m
JOIN tick_names t ON t.name NOT IN ('event_id', 'symbol', 'price', 'event_timestamp')
LEFT JOIN payload_fields f ON f.arrival = m.arrival AND f.name = t.name
WHERE len(m.errors) = 0
GROUP BY ALL
