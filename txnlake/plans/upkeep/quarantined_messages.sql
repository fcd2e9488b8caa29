-- Each message of stored Quarantine once, as its first attempt wrote it.
SELECT * FROM stored_quarantine
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY bronze_ingest_ts) = 1
