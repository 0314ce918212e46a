-- The archived bronze rows that reach silver, enriched. Rounding goes through the decimal text of a double.
SELECT *,
       coalesce(try(round((ask - bid)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE), ask - bid) AS spread,
       coalesce(try(round(((ask + bid) / 2)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE), (ask + bid) / 2) AS mid_price
FROM bronze
LEFT JOIN instants USING (event_timestamp)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY batch_id, event_id ORDER BY arrival) = 1
