-- uses: valid_events
WITH first_of_event AS (
    SELECT * FROM valid_events
    WHERE micros_behind <= 3600000000
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, event_id ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
),
survivors AS (
    SELECT * FROM first_of_event
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, transaction_id
        ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
)
SELECT date_trunc('minute', event_ts) AS window_start,
       customer_id,
       count(*) AS transaction_count,
       sum(amount) AS total_revenue,
       avg(amount) AS avg_transaction_value,
       batch_id
FROM survivors
GROUP BY ALL
