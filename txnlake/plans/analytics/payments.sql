-- Each transaction of stored Silver as it first arrived, if its amount is finite.
SELECT * FROM stored_silver
QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY silver_processed_ts, kafka_partition, kafka_offset) = 1
    AND isfinite(amount)
