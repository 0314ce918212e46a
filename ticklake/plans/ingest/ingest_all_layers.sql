SELECT batch_id, count(*) AS bronze_rows,
       count(DISTINCT [event_id]) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (NOT is_valid) AS dlq_rows,
       count(*) FILTER (is_valid) - silver_rows AS duplicate_rows
FROM messages
GROUP BY batch_id
