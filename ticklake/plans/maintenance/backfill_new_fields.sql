SELECT kafka_partition, kafka_offset, max(text) FILTER (name = 'route_code') AS route_code,
       max(CASE WHEN name = 'conditions' AND kind = 'array'
                THEN coalesce(array_to_string(text ->> '$[*]', ','), '') END) AS conditions,
       CASE WHEN count(payload) > 0 THEN coalesce(string_agg(name, ',' ORDER BY name) FILTER (
           name NOT IN ('route_code', 'conditions') AND name NOT IN (SELECT name FROM tick_names)
       ), '') END AS other_fields
FROM envelopes
LEFT JOIN payload_fields USING (arrival)
GROUP BY kafka_partition, kafka_offset
