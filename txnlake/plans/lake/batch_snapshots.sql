-- uses: silver_refine
SELECT batch_id,
       count(*) AS total_transactions,
       sum(amount) AS total_revenue,
       avg(amount) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers,
       silver_processed_ts AS as_of
FROM silver_refine
GROUP BY ALL
