-- uses: payments
SELECT transaction_id, customer_id, event_ts,
       count(*) OVER ten_minutes AS count_10m, sum(amount) OVER ten_minutes AS amount_10m,
       count(*) OVER one_day AS count_24h, sum(amount) OVER one_day AS amount_24h
FROM payments
WINDOW history AS (PARTITION BY customer_id ORDER BY epoch_us(event_ts)),
       ten_minutes AS (history RANGE 600000000 PRECEDING),
       one_day AS (history RANGE 86400000000 PRECEDING)
