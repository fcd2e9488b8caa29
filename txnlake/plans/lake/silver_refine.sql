-- uses: valid_events
WITH first_of_event AS (
    SELECT * FROM valid_events
    WHERE micros_behind <= 600000000
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, event_id ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
)
SELECT event_id, transaction_id, customer_id, amount, currency, merchant, event_ts, event_date,
       kafka_partition, kafka_offset, bronze_ingest_ts, bronze_ingest_ts AS silver_processed_ts,
       batch_id
FROM first_of_event
QUALIFY row_number() OVER (
    PARTITION BY batch_id, transaction_id
    ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
