WITH flagged AS (
    SELECT *, kafka_timestamp > lag(kafka_timestamp) OVER (PARTITION BY producer_id ORDER BY arrival)
                                + INTERVAL 60 SECOND AS after_gap
    FROM messages
    WHERE producer_id IS NOT NULL
)
SELECT producer_id, min(kafka_timestamp) AS started_at, max(kafka_timestamp) AS ended_at, count(*) AS messages,
       count(*) FILTER (NOT is_valid) AS rejected
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY producer_id ORDER BY arrival) AS session FROM flagged)
GROUP BY producer_id, session
