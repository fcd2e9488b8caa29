WITH minutes AS (
    SELECT date_trunc('minute', event_ts) AS minute, count(*) AS n,
           sum(try_cast(amount AS DECIMAL(28, 8))) AS total,
           sum(amount) FILTER (NOT isfinite(amount)) AS non_finite
    FROM stored_silver GROUP BY ALL
)
SELECT minute, n AS transactions, coalesce(non_finite, round(total, 2)::DOUBLE) AS revenue,
       coalesce(non_finite, ((floor(200 * total)::HUGEINT + n) // (2 * n)) / 100)
           AS avg_transaction_value
FROM minutes
ORDER BY minute DESC
LIMIT 20
