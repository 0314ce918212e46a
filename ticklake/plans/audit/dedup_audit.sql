SELECT arrival_date, count(*) FILTER (kept AND fresh) AS kept_new, count(*) FILTER (kept AND NOT fresh) AS kept_repeats,
       count(*) FILTER (NOT kept AND NOT fresh) AS dropped_repeats, count(*) FILTER (NOT kept AND fresh) AS dropped_new
FROM (SELECT arrival_date, arrival = min(arrival) OVER (PARTITION BY batch_id, event_id) AS kept,
             arrival = min(arrival) OVER (PARTITION BY msg_value) AS fresh
      FROM messages
      WHERE is_valid)
GROUP BY arrival_date
