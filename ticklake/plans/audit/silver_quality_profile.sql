SELECT arrival_date, exchange, count(*) AS ticks, count(*) FILTER (event_id IS NULL) AS missing_id,
       count(*) FILTER (event_ts IS NULL) AS bad_time, count(*) FILTER (volume IS NULL OR volume <= 0) AS bad_volume,
       count(*) FILTER (NOT quoted) AS bad_quote, count(*) FILTER (quoted AND bid > ask) AS crossed,
       count(*) FILTER (quoted AND bid = ask) AS locked,
       count(*) FILTER (quoted AND (price < bid AND price < ask OR price > bid AND price > ask)) AS outside_quote
FROM (SELECT *, coalesce(isfinite(bid) AND bid > 0 AND isfinite(ask) AND ask > 0, false) AS quoted FROM silver)
GROUP BY arrival_date, exchange
