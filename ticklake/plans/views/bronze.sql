-- The archived bronze rows with UTC times, their place in arrival order and the silver filter's verdict.
SELECT * REPLACE (make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
                  make_timestamp(epoch_us(ingested_at)) AS ingested_at),
       make_timestamp(epoch_us(kafka_timestamp))::DATE AS arrival_date,
       row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset, ingested_at) AS arrival,
       coalesce(symbol IS NOT NULL AND isfinite(price) AND price > 0, false) AS is_valid
FROM bronze_ticks
