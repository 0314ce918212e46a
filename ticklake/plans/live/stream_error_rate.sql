SELECT *, (sum(messages) OVER so_far)::BIGINT AS total_messages, (sum(rejected) OVER so_far)::BIGINT AS total_rejected,
       round_even(1000 * total_rejected / total_messages, 0) / 10 AS error_rate
FROM (SELECT date_trunc('minute', kafka_timestamp) AS minute_start, count(*) AS messages,
             count(*) FILTER (NOT is_valid) AS rejected
      FROM messages
      GROUP BY minute_start)
WINDOW so_far AS (ORDER BY minute_start)
