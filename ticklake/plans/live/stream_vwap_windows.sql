SELECT symbol, window_start, count(*) FILTER (NOT late) AS ticks, count(*) FILTER (late) AS late_ticks,
       coalesce(sum(traded) FILTER (NOT late), 0)::BIGINT AS volume,
       sum(price * traded) FILTER (NOT late) / nullif(sum(traded) FILTER (NOT late), 0) AS vwap
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
             received_at > window_start + INTERVAL 15 MINUTE AS late
      FROM trades)
GROUP BY symbol, window_start
