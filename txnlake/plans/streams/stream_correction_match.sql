-- uses: quarantine_invalid, valid_events
SELECT bad.kafka_partition, bad.kafka_offset, bad.transaction_id, bad.failure_reason,
       fix.kafka_partition AS fix_partition, fix.kafka_offset AS fix_offset,
       epoch_us(fix.kafka_ingest_ts) - epoch_us(bad.kafka_ingest_ts) AS wait_microseconds
FROM quarantine_invalid bad
LEFT JOIN valid_events fix
       ON fix.transaction_id = bad.transaction_id
      AND fix.kafka_ingest_ts
          BETWEEN bad.kafka_ingest_ts AND bad.kafka_ingest_ts + INTERVAL 10 MINUTE
WHERE bad.transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bad.kafka_partition, bad.kafka_offset
    ORDER BY fix.kafka_ingest_ts, fix.kafka_partition, fix.kafka_offset) = 1
