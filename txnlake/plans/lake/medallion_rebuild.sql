-- uses: first_events
WITH survivors AS (
    SELECT * FROM first_events
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
)
SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       customer_id,
       count(*) AS transaction_count,
       sum(amount) AS total_revenue,
       avg(amount) AS avg_transaction_value,
       event_date AS window_date
FROM survivors
GROUP BY ALL
