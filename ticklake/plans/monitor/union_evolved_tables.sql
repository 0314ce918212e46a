SELECT origin, event_id, schema_version, symbol, price, volume, bid, ask, exchange, event_timestamp,
       analyst_rating, market_cap_billions, ingested_at
FROM (SELECT 'legacy_ticks' AS origin, * FROM legacy_ticks
      UNION ALL BY NAME
      SELECT 'bronze_ticks' AS origin, * FROM bronze)
