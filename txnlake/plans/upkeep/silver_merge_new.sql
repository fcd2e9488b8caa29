-- uses: silver_refine
WITH firsts AS (
    SELECT * EXCLUDE (bronze_ingest_ts, silver_processed_ts) FROM silver_refine
    QUALIFY row_number() OVER (
                PARTITION BY event_id ORDER BY batch_id, kafka_partition, kafka_offset) = 1
        AND row_number() OVER (
                PARTITION BY transaction_id ORDER BY batch_id, kafka_partition, kafka_offset) = 1
)
SELECT * FROM firsts
WHERE event_id NOT IN (SELECT event_id FROM stored_silver)
  AND transaction_id NOT IN (SELECT transaction_id FROM stored_silver)
