SELECT arrival_date, producer_id, count(seconds) AS timed_ticks, count(*) FILTER (seconds > 0) AS ahead_ticks,
       avg(seconds) FILTER (seconds > 0) AS mean_lead_seconds, max(seconds) FILTER (seconds > 0) AS max_lead_seconds
FROM (SELECT *, (epoch_us(event_ts) - epoch_us(kafka_timestamp)) / 1e6 AS seconds
      FROM bronze
      LEFT JOIN instants USING (event_timestamp))
GROUP BY ALL
