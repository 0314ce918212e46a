SELECT reason, error, count(*) AS messages
FROM (SELECT CASE WHEN is_valid THEN 'contract violation' ELSE 'null or invalid symbol/price' END AS reason,
             unnest(errors || [CASE WHEN symbol IS NULL THEN 'Field ''symbol'' must not be null' END,
                               CASE WHEN NOT coalesce(isfinite(price) AND price > 0, false)
                                    THEN 'Field ''price'' must be a number above 0' END]) AS error
      FROM verdicts)
WHERE error IS NOT NULL
GROUP BY ALL
