-- The last value of each top-level name of each object payload.
SELECT m.arrival, m.kafka_timestamp, f.key AS name, f.value ->> '$' AS text,
       CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       CASE WHEN kind = 'number' OR text IN ('NaN', 'Infinity', '-Infinity') THEN text::DOUBLE END AS number,
       CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(text) AS DOUBLE) END AS spelt_number
FROM envelopes m, json_each(m.payload) f
QUALIFY f.id = max(f.id) OVER (PARTITION BY m.arrival, f.key)
