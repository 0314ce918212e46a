SELECT arrival_date, count(*) AS repeated_payloads, sum(retries)::BIGINT AS retries,
       count(*) FILTER (delay > 10) AS over_10s, count(*) FILTER (delay > 60) AS over_1m,
       count(*) FILTER (delay > 3600) AS over_1h, max(delay) AS max_delay_seconds
FROM (SELECT min(arrival_date) AS arrival_date, count(*) - 1 AS retries,
             (epoch_us(max(kafka_timestamp)) - epoch_us(min(kafka_timestamp))) / 1e6 AS delay
      FROM envelopes
      WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
      GROUP BY msg_value
      HAVING retries > 0)
GROUP BY arrival_date
