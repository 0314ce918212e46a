-- The UTC instant of every readable event_timestamp text.
SELECT event_timestamp,
       make_timestamp(epoch_us(try_cast(
           CASE WHEN length(event_timestamp) = 10 THEN event_timestamp || ' 00:00:00Z'
                WHEN regexp_matches(event_timestamp, '(Z|[+-]\d\d:\d\d)$') THEN event_timestamp
                ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ))) AS event_ts
FROM (SELECT event_timestamp FROM bronze_ticks
      UNION SELECT event_timestamp FROM legacy_ticks
      UNION SELECT text FROM payload_fields WHERE name = 'event_timestamp')
WHERE regexp_full_match(event_timestamp,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
