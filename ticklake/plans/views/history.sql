-- The tick history with UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts,
                  make_timestamp(epoch_us(received_at)) AS received_at),
       make_timestamp(epoch_us(event_ts))::DATE AS trade_date,
       isfinite(price) AND price > 0 AS has_price,
       isfinite(bid) AND bid > 0 AND isfinite(ask) AND ask > 0 AS has_quote
FROM tick_history
