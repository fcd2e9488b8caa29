-- uses: payments
WITH price_lists AS (
    SELECT merchant, currency, count(*) AS n, list(amount ORDER BY amount) AS sorted
    FROM payments WHERE merchant <> '' GROUP BY ALL
),
fences AS (
    SELECT merchant, currency, sorted[(n + 3) // 4] AS q1, sorted[(3 * n + 3) // 4] AS q3,
           q3 + 3 * (q3 - q1) AS upper_fence
    FROM price_lists WHERE n >= 10
)
SELECT transaction_id, customer_id, merchant, currency, amount, q1, q3, upper_fence
FROM payments JOIN fences USING (merchant, currency)
WHERE amount - upper_fence > 0.000001
