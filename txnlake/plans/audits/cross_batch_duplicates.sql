-- uses: silver_messages
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id ORDER BY batch_id, kafka_partition, kafka_offset) AS place
    FROM silver_messages
)
SELECT transaction_id, count(*) AS messages, count(DISTINCT batch_id) AS batches,
       count(DISTINCT event_id) AS event_ids, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, sum(amount) FILTER (place > 1) AS excess_revenue
FROM numbered
GROUP BY transaction_id
HAVING batches > 1
