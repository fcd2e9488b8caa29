-- Each message of stored Silver once, as its first attempt wrote it.
SELECT * FROM stored_silver
QUALIFY row_number() OVER (
    PARTITION BY kafka_partition, kafka_offset ORDER BY silver_processed_ts) = 1
