-- uses: first_events, payments
WITH habits AS (
    SELECT customer_id, currency, count(*) AS past_payments, avg(amount) AS past_mean
    FROM payments GROUP BY ALL
)
SELECT event_id, transaction_id, customer_id, currency, amount, event_ts, past_payments, past_mean
FROM first_events JOIN habits USING (customer_id, currency)
WHERE past_payments >= 5 AND amount - 4 * past_mean > 0.000001
