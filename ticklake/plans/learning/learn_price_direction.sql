-- The share of rises per quote side stands in place of the model's probability, as the mark to meet.
WITH labelled AS (
    SELECT tick_id, symbol, trade_date = max(trade_date) OVER () AS tested,
           lead(price) OVER (PARTITION BY symbol, trade_date ORDER BY event_ts, tick_id) > price AS rose,
           CASE WHEN isfinite(ask) AND price >= ask THEN 'ask' WHEN isfinite(bid) AND price <= bid THEN 'bid'
                ELSE 'other' END AS side
    FROM trades
)
SELECT tick_id, symbol, rose,
       coalesce(avg(rose::INTEGER) FILTER (NOT tested) OVER (PARTITION BY side), 0.5) AS side_rate
FROM labelled
WHERE rose IS NOT NULL
QUALIFY tested
