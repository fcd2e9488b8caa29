-- uses: payments
WITH spending AS (
    SELECT event_date, customer_id, count(*) AS transactions, sum(amount) AS revenue
    FROM payments GROUP BY ALL
)
SELECT event_date,
       (row_number() OVER (
           PARTITION BY event_date ORDER BY round(revenue, 6) DESC, customer_id))::INTEGER
           AS "position",
       customer_id, transactions, revenue,
       revenue / sum(revenue) OVER (PARTITION BY event_date) AS revenue_share
FROM spending
QUALIFY "position" <= 5
