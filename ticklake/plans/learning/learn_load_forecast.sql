-- Without forecast, which the model chooses.
WITH used AS (
    SELECT symbol, trade_date, max(trade_date) OVER () AS test_date, hour(event_ts) * 2 + minute(event_ts) // 30 AS slot
    FROM history
    WHERE symbol IS NOT NULL AND event_ts IS NOT NULL
), grid AS (
    SELECT symbol, test_date, unnest(range(48)) AS slot
    FROM (SELECT DISTINCT symbol, test_date FROM used WHERE trade_date < test_date)
)
SELECT symbol, test_date + to_minutes(slot * 30) AS slot_start, count(*) FILTER (trade_date = test_date) AS actual,
       count(*) FILTER (trade_date < test_date) / (SELECT count(DISTINCT trade_date) - 1 FROM used) AS baseline
FROM grid
LEFT JOIN used USING (symbol, test_date, slot)
GROUP BY symbol, test_date, slot
