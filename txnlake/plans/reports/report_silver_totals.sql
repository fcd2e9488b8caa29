-- The mean is rounded in integers, as dividing decimals would give a double.
WITH totals AS (
    SELECT count(*) AS n, sum(try_cast(amount AS DECIMAL(28, 8))) AS total,
           sum(amount) FILTER (NOT isfinite(amount)) AS non_finite,
           count(DISTINCT customer_id) AS unique_customers
    FROM stored_silver
)
SELECT n AS total_transactions, coalesce(non_finite, round(total, 2)::DOUBLE) AS total_revenue,
       coalesce(non_finite, ((floor(200 * total)::HUGEINT + n) // (2 * n)) / 100)
           AS avg_transaction_value,
       unique_customers
FROM totals
