-- Without cluster_id, which the model chooses.
SELECT symbol, count(*) AS ticks, avg(ln(price)) AS log_price, avg(ln(volume)) AS log_volume,
       avg(ln((ask - bid) / price)) AS log_spread
FROM history
WHERE symbol IS NOT NULL AND has_price AND has_quote AND volume > 0 AND ask > bid
GROUP BY symbol
