WITH fields AS (
    SELECT name, count(*) AS field_values,
           [count(*) FILTER (kind = 'boolean'),
            count(try_cast(text AS BIGINT)) FILTER (kind = 'number' AND regexp_full_match(text, '-?\d+')),
            count(number), count(*) FILTER (kind = 'array'), count(*)] AS kept
    FROM payload_fields
    WHERE kind <> 'null' AND name NOT IN (SELECT name FROM tick_names)
    GROUP BY name
)
SELECT name AS field_name, field_values,
       ['boolean', 'bigint', 'double', 'array<string>', 'string'][choice] AS column_type,
       field_values - kept[choice] AS lost_values, lower(name) IN (SELECT name FROM tick_names) AS clashes
FROM (SELECT *, list_position(list_transform(kept, lambda n: n * 100 >= field_values * 95), true) AS choice FROM fields)
