WITH causes AS (
    SELECT arrival_date, producer_id,
           CASE WHEN payload IS NULL THEN 'not_an_object'
                WHEN symbol IS NULL THEN 'symbol_missing'
                WHEN coalesce(price_kind, 'null') = 'null' THEN 'price_missing'
                WHEN price IS NULL THEN 'price_mistyped'
                WHEN NOT isfinite(price) THEN 'price_not_finite'
                ELSE 'price_not_positive' END AS cause,
           count(*) AS messages, min(kafka_timestamp) AS first_at, max(kafka_timestamp) AS last_at
    FROM messages
    WHERE NOT is_valid
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY arrival_date) AS share FROM causes
