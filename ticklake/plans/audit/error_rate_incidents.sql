WITH bad AS (
    SELECT date_trunc('minute', kafka_timestamp) AS minute, count(*) AS total, count(*) FILTER (NOT is_valid) AS failed
    FROM bronze
    GROUP BY minute
    HAVING failed >= 2 AND failed * 10 > total
)
SELECT min(minute) AS started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at, sum(total)::BIGINT AS row_count,
       sum(failed)::BIGINT AS rejected, 100 * rejected / row_count AS error_rate, max(100 * failed / total) AS peak_rate
FROM (SELECT *, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS incident FROM bad)
GROUP BY incident
