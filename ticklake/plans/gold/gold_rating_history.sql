WITH rated AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, kafka_partition, kafka_offset, ingested_at) AS place
    FROM bronze_ticks
    JOIN instants USING (event_timestamp)
    WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND analyst_rating IN ('BUY', 'HOLD', 'SELL')
), flagged AS (
    SELECT *, analyst_rating IS DISTINCT FROM lag(analyst_rating) OVER (PARTITION BY symbol ORDER BY place) AS starts
    FROM rated
)
SELECT symbol, period_no, analyst_rating, min(event_ts) AS valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY period_no) AS valid_to, count(*) AS ticks,
       arg_max(market_cap_billions, place) AS market_cap_billions
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY place) AS period_no FROM flagged)
GROUP BY symbol, period_no, analyst_rating
