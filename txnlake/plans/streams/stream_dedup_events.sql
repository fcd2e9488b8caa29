-- uses: first_events
SELECT event_id, transaction_id, customer_id, amount, currency, merchant, event_ts,
       kafka_partition, kafka_offset
FROM first_events
