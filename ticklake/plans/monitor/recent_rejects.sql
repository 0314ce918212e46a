SELECT (row_number() OVER (ORDER BY arrival DESC))::INTEGER AS row_no, kafka_partition, kafka_offset, symbol, price,
       'null or invalid symbol/price' AS reason, ingested_at AS rejected_at
FROM bronze
WHERE NOT is_valid
QUALIFY row_no <= 10
