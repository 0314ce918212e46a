WITH linked AS (
    SELECT id, version, registered_at, coalesce(names, []) AS now, row_number() OVER (ORDER BY id) AS row_no,
           coalesce(lag(names) OVER (ORDER BY id), []) AS earlier
    FROM named_versions
)
SELECT id, row_no, version, registered_at, coalesce(array_to_string(now, ','), '') AS fields,
       len(now)::INTEGER AS field_count,
       coalesce(array_to_string(list_filter(now, lambda name: name NOT IN earlier), ','), '') AS added,
       coalesce(array_to_string(list_filter(earlier, lambda name: name NOT IN now), ','), '') AS removed
FROM linked
