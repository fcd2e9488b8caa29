-- uses: payments
WITH favourites AS (
    SELECT customer_id, merchant AS top_merchant
    FROM payments WHERE merchant <> '' GROUP BY customer_id, merchant
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, merchant) = 1
)
SELECT customer_id, count(*) AS transactions, sum(amount) AS revenue,
       median(amount) AS median_amount, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(DISTINCT event_date) AS active_days,
       count(DISTINCT nullif(merchant, '')) AS merchants, top_merchant
FROM payments LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
