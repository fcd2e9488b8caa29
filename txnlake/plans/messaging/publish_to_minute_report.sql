WITH timely AS (
    SELECT transaction_id, customer_id, amount, event_ts, queued_ts,
           coalesce(event_id, transaction_id || '-' || customer_id || '-'
                              || strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00')) AS event_id,
           floor(epoch_us(queued_ts) / 10000000) AS batch_id
    FROM outbox_payments
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount > 0
    QUALIFY event_ts >= max(event_ts) OVER (PARTITION BY batch_id) - INTERVAL 10 MINUTE
),
first_of_event AS (
    SELECT * FROM timely
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, event_id
        ORDER BY queued_ts, transaction_id, customer_id, event_ts, amount) = 1
),
silver AS (
    SELECT * FROM first_of_event
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, transaction_id ORDER BY queued_ts, customer_id, event_ts, amount) = 1
),
minutes AS (
    SELECT date_trunc('minute', event_ts) AS minute, count(*) AS transactions,
           sum(amount::DECIMAL(28, 8)) AS total
    FROM silver GROUP BY ALL
)
SELECT minute, transactions, round(total, 2)::DOUBLE AS revenue,
       ((floor(200 * total)::HUGEINT + transactions) // (2 * transactions)) / 100
           AS avg_transaction_value
FROM minutes
ORDER BY minute DESC
LIMIT 20
