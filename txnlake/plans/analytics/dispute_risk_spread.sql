-- uses: patronage
WITH RECURSIVE rates AS (
    SELECT customer_id, coalesce(avg(disputed::INTEGER), 0) AS own_rate
    FROM (SELECT DISTINCT customer_id, transaction_id FROM stored_silver)
    LEFT JOIN dispute_labels USING (transaction_id)
    GROUP BY customer_id
),
risks AS (
    SELECT 0 AS step, customer_id, own_rate, own_rate AS risk FROM rates
    UNION ALL
    SELECT step + 1, customer_id, own_rate, (own_rate + avg(merchant_risk)) / 2
    FROM (
        SELECT step, customer_id, own_rate, avg(risk) OVER (PARTITION BY merchant) AS merchant_risk
        FROM risks JOIN patronage USING (customer_id)
        WHERE step < 10
    )
    GROUP BY step, customer_id, own_rate
)
SELECT customer_id, rates.own_rate, coalesce(risk, rates.own_rate) AS risk
FROM rates LEFT JOIN (SELECT * FROM risks WHERE step = 10) USING (customer_id)
