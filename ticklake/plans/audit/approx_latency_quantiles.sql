-- The sorted latencies stand in place of the three quantiles, which the job estimates.
WITH latencies AS (
    SELECT 'ingest' AS stage, kafka_timestamp, (epoch_us(ingested_at) - epoch_us(kafka_timestamp)) / 1e6 AS seconds
    FROM bronze
    UNION ALL
    SELECT 'delivery', kafka_timestamp, (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1e6
    FROM bronze
    JOIN instants USING (event_timestamp)
    WHERE event_ts IS NOT NULL
)
SELECT stage, date_trunc('hour', kafka_timestamp) AS arrival_hour, count(*) AS row_count,
       max(seconds) AS max_seconds, list(seconds ORDER BY seconds) AS sorted_seconds
FROM latencies
GROUP BY stage, arrival_hour
