-- The correlation of every two symbols over the half hours in which both have a return.
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS windows,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM half_hour_returns a
JOIN half_hour_returns b ON a.half_hour = b.half_hour AND a.symbol < b.symbol
WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
GROUP BY ALL
