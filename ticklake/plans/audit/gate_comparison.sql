SELECT producer_id, is_valid AS passes_filter, len(errors) = 0 AS passes_contract, count(*) AS messages
FROM verdicts
GROUP BY ALL
