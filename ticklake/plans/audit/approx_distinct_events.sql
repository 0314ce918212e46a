-- distinct_ids is the true number here, which the job estimates.
SELECT ['day_exchange', 'day', 'exchange', 'all'][grouping(arrival_date, exchange) + 1] AS scope,
       arrival_date, exchange, count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids
FROM bronze
WHERE event_id IS NOT NULL
GROUP BY CUBE (arrival_date, exchange)
HAVING row_count > 0
