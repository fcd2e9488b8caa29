-- uses: first_events
SELECT customer_id, count(*) AS transactions, sum(amount) AS revenue,
       avg(amount) AS avg_transaction_value, max(event_ts) AS last_event_ts,
       last(amount ORDER BY event_ts, kafka_partition, kafka_offset) AS last_amount
FROM first_events
GROUP BY customer_id
