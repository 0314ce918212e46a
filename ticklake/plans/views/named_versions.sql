-- The schema versions with their distinct names; null unless the stored text is a JSON array of strings.
SELECT *, try(CASE WHEN json_type(fields) = 'ARRAY'
                    AND len(list_filter(json_type(fields, '$[*]'), lambda kind: kind <> 'VARCHAR')) = 0
                   THEN list_sort(list_distinct(fields ->> '$[*]')) END) AS names
FROM schema_versions
