-- uses: silver_refine
WITH marked AS (
    SELECT batch_id, amount,
           row_number() OVER (PARTITION BY customer_id ORDER BY batch_id) = 1 AS is_newcomer
    FROM silver_refine
),
batches AS (
    SELECT batch_id, count(*) AS n, sum(amount) AS revenue,
           count(*) FILTER (is_newcomer) AS newcomers
    FROM marked GROUP BY batch_id
)
SELECT batch_id, (sum(n) OVER so_far)::BIGINT AS total_transactions,
       sum(revenue) OVER so_far AS total_revenue,
       total_revenue / total_transactions AS avg_transaction_value,
       (sum(newcomers) OVER so_far)::BIGINT AS unique_customers
FROM batches
WINDOW so_far AS (ORDER BY batch_id)
