-- uses: patronage
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY merchant) AS customers FROM patronage)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) AS shared_customers,
       a.customers AS customers_a, b.customers AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM patronage) / (a.customers * b.customers)
           AS lift
FROM sized a JOIN sized b ON a.customer_id = b.customer_id AND a.merchant < b.merchant
GROUP BY a.merchant, b.merchant, a.customers, b.customers
HAVING count(*) >= 5
