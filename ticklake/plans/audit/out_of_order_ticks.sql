SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS ticks,
       count(*) FILTER (lateness > 0) AS out_of_order, count(*) FILTER (lateness > 10e6) AS over_10s,
       count(*) FILTER (lateness > 60e6) AS over_1m, count(*) FILTER (lateness > 600e6) AS over_10m,
       count(*) FILTER (lateness > 3600e6) AS over_1h, max(lateness) AS max_lateness_us
FROM (SELECT received_at, greatest(max(epoch_us(event_ts)) OVER earlier - epoch_us(event_ts), 0) AS lateness
      FROM history
      WHERE event_ts IS NOT NULL
      WINDOW earlier AS (ORDER BY received_at, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY received_hour
