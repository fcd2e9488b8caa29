-- uses: valid_events, silver_refine
WITH known AS (
    SELECT event_id, transaction_id FROM stored_silver
    UNION ALL
    SELECT event_id, transaction_id FROM silver_refine
),
first_of_event AS (
    SELECT * FROM valid_events
    WHERE micros_behind > 600000000
      AND event_id NOT IN (SELECT event_id FROM known)
      AND transaction_id NOT IN (SELECT transaction_id FROM known)
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
)
SELECT event_id, transaction_id, customer_id, amount, currency, merchant, event_ts,
       kafka_partition, kafka_offset, batch_id, micros_behind // 1000000 AS seconds_behind
FROM first_of_event
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
