-- Every raw message with its list of contract errors.
SELECT m.*, list_filter([
           CASE WHEN event_id IS NULL THEN 'Missing required field: ''event_id''' END,
           CASE WHEN event_timestamp IS NULL THEN 'Missing required field: ''event_timestamp''' END,
           CASE WHEN coalesce(price_kind, 'null') = 'null' THEN 'Missing required field: ''price''' END,
           CASE WHEN symbol IS NULL THEN 'Missing required field: ''symbol''' END,
           CASE WHEN price_kind NOT IN ('null', 'boolean') AND NOT coalesce(isfinite(spelt_price), false)
                THEN 'Field ''price'' must be numeric' END,
           CASE WHEN v.kind IN ('array', 'object')
                  OR v.kind = 'number' AND NOT isfinite(v.number)
                  OR v.kind = 'string' AND NOT regexp_full_match(v.text, ' *[+-]?\d+ *')
                THEN 'Field ''volume'' must be integer' END
       ], lambda message: message IS NOT NULL) AS errors
FROM messages m
LEFT JOIN payload_fields v ON v.arrival = m.arrival AND v.name = 'volume'
