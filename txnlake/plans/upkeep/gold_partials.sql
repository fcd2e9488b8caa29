-- Each partial row of stored Gold once, as its last attempt wrote it.
SELECT * FROM stored_gold
QUALIFY row_number() OVER (
    PARTITION BY batch_id, window_start, customer_id ORDER BY gold_processed_ts DESC) = 1
