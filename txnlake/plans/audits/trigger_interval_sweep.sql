-- uses: valid_events
WITH recut AS (
    SELECT *, floor(epoch_us(kafka_ingest_ts) / (trigger_seconds * 1e6)) AS cut
    FROM (SELECT *, unnest([2, 10, 60, 600]) AS trigger_seconds FROM valid_events)
),
timely AS (
    SELECT * FROM recut
    QUALIFY event_ts >= max(event_ts) OVER (PARTITION BY trigger_seconds, cut) - INTERVAL 10 MINUTE
),
first_of_event AS (
    SELECT * FROM timely
    QUALIFY row_number() OVER (
        PARTITION BY trigger_seconds, cut, event_id
        ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
),
survivors AS (
    SELECT * FROM first_of_event
    QUALIFY row_number() OVER (
        PARTITION BY trigger_seconds, cut, transaction_id
        ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
)
SELECT trigger_seconds,
       count(*) AS silver_rows,
       sum(amount) AS revenue,
       count(*) - count(DISTINCT transaction_id) AS double_counted_rows,
       (SELECT count(DISTINCT transaction_id) FROM valid_events) - count(DISTINCT transaction_id)
           AS lost_transactions
FROM survivors
GROUP BY trigger_seconds
