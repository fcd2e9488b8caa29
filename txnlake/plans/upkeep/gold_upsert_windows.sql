-- uses: gold_partials, gold_minute_metrics
SELECT window_start, customer_id,
       sum(transaction_count)::BIGINT AS transaction_count,
       sum(total_revenue) AS total_revenue,
       sum(total_revenue) / sum(transaction_count) AS avg_transaction_value,
       CASE WHEN bool_and(fresh) THEN 'inserted'
            WHEN bool_or(fresh) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (
    SELECT *, false AS fresh FROM gold_partials
    UNION ALL BY NAME
    SELECT *, true AS fresh FROM gold_minute_metrics
)
GROUP BY window_start, customer_id
