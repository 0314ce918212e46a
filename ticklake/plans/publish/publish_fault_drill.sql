SELECT printf('EVT-%08d', tick_id) AS event_id, CASE WHEN NOT chosen THEN nullif(symbol, '') END AS msg_key,
       CASE WHEN chosen THEN 5 ELSE 10 END AS field_count, chosen AS injected,
       chosen OR symbol IS NULL OR NOT coalesce(has_price, false) AS rejected
FROM (SELECT *, tick_id % 20 IN (19, -1) AS chosen FROM history)
