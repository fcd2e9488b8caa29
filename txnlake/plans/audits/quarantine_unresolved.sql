-- uses: quarantined_messages
SELECT transaction_id, count(*) OVER same AS messages, min(kafka_ingest_ts) OVER same AS first_seen,
       kafka_ingest_ts AS last_seen, failure_reason, customer_id, amount
FROM quarantined_messages
WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM stored_silver)
WINDOW same AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    same ORDER BY kafka_ingest_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
