-- uses: payments
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
       customer_id, merchant, currency, amount, event_ts,
       epoch_us(event_ts) - epoch_us(lag(event_ts) OVER alike) AS gap_microseconds
FROM payments
WHERE merchant <> ''
WINDOW alike AS (
    PARTITION BY customer_id, merchant, currency, amount ORDER BY event_ts, transaction_id)
QUALIFY gap_microseconds <= 60000000
