WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER (NOT is_valid) AS rejected FROM bronze
)
SELECT 'rows' AS panel, 'bronze' AS item, total::DOUBLE AS figure FROM counts
UNION ALL SELECT 'rows', 'silver', count(*) FROM silver
UNION ALL SELECT 'rows', 'dlq', rejected FROM counts
UNION ALL SELECT 'error_rate', 'percent', round_even(1000 * rejected / greatest(total, 1), 0) / 10 FROM counts
UNION ALL SELECT 'last_price', symbol, arg_max(price, arrival) FROM silver WHERE symbol <> '' GROUP BY symbol
UNION ALL SELECT 'volume', exchange, coalesce(sum(volume), 0) FROM silver WHERE exchange IS NOT NULL GROUP BY exchange
