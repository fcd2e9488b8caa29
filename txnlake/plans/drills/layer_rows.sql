-- Every row that the lake job stores, and whether its batch began before the drills' interruption.
-- uses: checked_messages, quarantine_invalid, silver_refine, gold_minute_metrics
WITH stored AS (
    SELECT 'bronze' AS layer, batch_id, kafka_partition, kafka_offset, event_date AS layer_date,
           NULL::DOUBLE AS revenue
    FROM checked_messages
    UNION ALL
    SELECT 'quarantine', batch_id, kafka_partition, kafka_offset, event_date, NULL
    FROM quarantine_invalid
    UNION ALL
    SELECT 'silver', batch_id, kafka_partition, kafka_offset, event_date, amount FROM silver_refine
    UNION ALL
    SELECT 'gold', batch_id, NULL, NULL, window_date, total_revenue FROM gold_minute_metrics
),
batches AS (
    SELECT batch_id, min(kafka_ingest_ts) < TIMESTAMPTZ '2025-04-01 00:00:00+00' AS early
    FROM topic_messages GROUP BY ALL
)
SELECT * FROM stored JOIN batches USING (batch_id)
