-- uses: gold_partials
WITH partials AS (
    SELECT *, sum(transaction_count) OVER (PARTITION BY window_start) AS minute_transactions
    FROM gold_partials
)
SELECT grain, date_trunc(grain, window_start) AS period_start,
       sum(transaction_count)::BIGINT AS transactions,
       sum(total_revenue) AS revenue,
       sum(total_revenue) / sum(transaction_count) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers,
       max(minute_transactions)::BIGINT AS peak_minute_transactions
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM partials)
GROUP BY ALL
