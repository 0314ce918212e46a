SELECT (row_number() OVER (ORDER BY arrival DESC))::INTEGER AS row_no, nullif(symbol, '') AS symbol, price, volume,
       spread, mid_price, exchange, analyst_rating, ingested_at AS processed_at
FROM silver
QUALIFY row_no <= 20
