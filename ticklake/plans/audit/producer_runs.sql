WITH ticks AS (
    SELECT DISTINCT producer_id, event_ts, try_cast(event_id[5:] AS BIGINT) AS number
    FROM bronze_ticks
    JOIN instants USING (event_timestamp)
    WHERE producer_id IS NOT NULL AND event_ts IS NOT NULL AND regexp_full_match(event_id, 'EVT-\d{1,18}')
), flagged AS (
    SELECT *, coalesce(number < lag(number) OVER (PARTITION BY producer_id ORDER BY event_ts, number), true) AS starts
    FROM ticks
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY producer_id ORDER BY event_ts, number) AS run_no
    FROM flagged
)
SELECT producer_id, run_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       first(number ORDER BY event_ts, number) AS first_number, last(number ORDER BY event_ts, number) AS last_number,
       count(*) AS ticks, last_number - first_number + 1 - count(DISTINCT number) AS missing_ids
FROM numbered
GROUP BY producer_id, run_no
