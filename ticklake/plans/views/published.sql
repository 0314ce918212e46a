-- The tick history as v1 events.
SELECT tick_id, printf('EVT-%08d', tick_id) AS event_id, symbol, volume, exchange, nullif(symbol, '') AS msg_key,
       CASE WHEN isfinite(price) THEN round_even(price, 2) END AS price,
       CASE WHEN isfinite(bid) THEN round_even(bid, 2) END AS bid,
       CASE WHEN isfinite(ask) THEN round_even(ask, 2) END AS ask,
       replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_timestamp
FROM history
