WITH silver AS (
    SELECT batch_id, count(DISTINCT silver_processed_ts) AS attempts, count(*) AS transactions,
           min(silver_processed_ts) AS first_ts, max(silver_processed_ts) AS last_ts
    FROM stored_silver GROUP BY ALL
),
gold AS (
    SELECT batch_id, count(DISTINCT gold_processed_ts) AS attempts,
           sum(transaction_count)::BIGINT AS transactions,
           min(gold_processed_ts) AS first_ts, max(gold_processed_ts) AS last_ts
    FROM stored_gold GROUP BY ALL
)
SELECT batch_id,
       CASE WHEN silver.attempts IS NULL THEN 'missing_from_silver'
            WHEN gold.attempts IS NULL THEN 'missing_from_gold'
            WHEN silver.attempts > 1 OR gold.attempts > 1 THEN 'retried' END AS trouble,
       coalesce(silver.attempts, 0) AS silver_attempts,
       coalesce(gold.attempts, 0) AS gold_attempts,
       coalesce(silver.transactions, 0) AS silver_transactions,
       coalesce(gold.transactions, 0) AS gold_transactions,
       least(silver.first_ts, gold.first_ts) AS first_write_ts,
       greatest(silver.last_ts, gold.last_ts) AS last_write_ts
FROM silver FULL JOIN gold USING (batch_id)
WHERE trouble IS NOT NULL
