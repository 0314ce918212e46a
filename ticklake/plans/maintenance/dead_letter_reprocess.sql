WITH judged AS (
    SELECT *, coalesce(NOT is_valid AND symbol IS NOT NULL AND price_kind = 'string'
                       AND isfinite(spelt_price) AND spelt_price > 0, false) AS recoverable
    FROM messages
)
SELECT kafka_partition, kafka_offset, batch_id, event_id, symbol,
       CASE WHEN NOT recoverable THEN 'dead'
            WHEN EXISTS (SELECT 1 FROM judged o
                         WHERE o.batch_id = d.batch_id AND o.event_id IS NOT DISTINCT FROM d.event_id
                           AND (o.is_valid OR o.recoverable AND o.arrival < d.arrival)) THEN 'duplicate'
            ELSE 'recovered' END AS status,
       CASE WHEN recoverable THEN spelt_price END AS price
FROM judged d
WHERE NOT is_valid
