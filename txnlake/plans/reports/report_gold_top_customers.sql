SELECT customer_id, sum(total_revenue) AS revenue, sum(transaction_count)::BIGINT AS transactions,
       avg(avg_transaction_value) AS avg_txn_value
FROM stored_gold
GROUP BY customer_id
ORDER BY round(revenue, 6) DESC, customer_id
LIMIT 10
