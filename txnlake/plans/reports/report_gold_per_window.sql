SELECT window_start, window_end, sum(transaction_count)::BIGINT AS transactions,
       sum(total_revenue) AS revenue, avg(avg_transaction_value) AS avg_transaction_value
FROM stored_gold
GROUP BY ALL
ORDER BY window_start DESC
LIMIT 20
