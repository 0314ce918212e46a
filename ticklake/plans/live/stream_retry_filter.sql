SELECT decode(msg_key) AS msg_key, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT msg_key, msg_value FROM raw_events)
GROUP BY ALL
