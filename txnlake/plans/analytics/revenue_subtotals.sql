-- uses: payments
SELECT CASE grouping(event_date, merchant) WHEN 0 THEN 'merchant' WHEN 1 THEN 'day'
            ELSE 'currency' END AS level,
       currency, event_date, merchant, count(*) AS transactions, sum(amount) AS revenue,
       avg(amount) AS avg_transaction_value, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT * REPLACE (upper(trim(currency, ' ')) AS currency) FROM payments)
GROUP BY currency, ROLLUP (event_date, merchant)
