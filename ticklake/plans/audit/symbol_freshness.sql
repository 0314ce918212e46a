WITH seen AS (
    SELECT symbol, max(kafka_timestamp) AS last_at, arg_max(price, arrival) AS last_price,
           (max(epoch_us(max(kafka_timestamp))) OVER () - epoch_us(max(kafka_timestamp))) / 1e6 AS age_seconds
    FROM bronze
    WHERE is_valid
    GROUP BY symbol
)
SELECT coalesce(s.symbol, l.symbol) AS symbol,
       CASE WHEN l.symbol IS NULL THEN 'unlisted' WHEN s.symbol IS NULL THEN 'silent'
            WHEN age_seconds > 3600 THEN 'stale' ELSE 'live' END AS status,
       last_at, last_price, age_seconds,
       CASE WHEN isfinite(base_price) AND base_price > 0 THEN last_price / base_price END AS price_ratio
FROM seen s
FULL JOIN listings l ON l.symbol = s.symbol
