-- uses: silver_refine
WITH customers AS (
    SELECT customer_id, count(*) AS n, sum(try_cast(amount AS DECIMAL(28, 8))) AS total,
           sum(amount) FILTER (NOT isfinite(amount)) AS non_finite
    FROM silver_refine GROUP BY ALL
)
SELECT customer_id, n AS transactions, coalesce(non_finite, round(total, 2)::DOUBLE) AS revenue,
       coalesce(non_finite, ((floor(200 * total)::HUGEINT + n) // (2 * n)) / 100)
           AS avg_transaction_value
FROM customers
ORDER BY revenue DESC, customer_id
LIMIT 5
