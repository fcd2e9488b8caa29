-- message_value is meant as a JSON value: its escapes and the spelling of its numbers are free.
WITH payloads AS (
    SELECT transaction_id, customer_id, amount, currency, merchant,
           strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS "timestamp", event_id
    FROM outbox_payments
)
SELECT coalesce(nullif(customer_id, 0)::VARCHAR, 'unknown') AS message_key,
       to_json(payloads)::VARCHAR AS message_value,
       *
FROM payloads
