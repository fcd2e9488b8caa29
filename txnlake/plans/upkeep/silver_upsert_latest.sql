-- uses: silver_refine
SELECT event_id, transaction_id, customer_id, amount, currency, merchant, event_ts,
       CASE WHEN NOT fresh THEN 'unchanged'
            WHEN bool_and(fresh) OVER (PARTITION BY transaction_id) THEN 'inserted'
            ELSE 'updated' END AS change
FROM (
    SELECT *, false AS fresh FROM stored_silver
    UNION ALL BY NAME
    SELECT *, true AS fresh FROM silver_refine
)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_ts DESC, fresh, kafka_partition, kafka_offset, silver_processed_ts) = 1
