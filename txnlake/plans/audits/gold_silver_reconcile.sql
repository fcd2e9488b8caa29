WITH silver AS (
    SELECT event_date AS day, batch_id, date_trunc('minute', event_ts) AS window_start, customer_id,
           count(*) AS n, sum(amount) AS revenue
    FROM stored_silver GROUP BY ALL
),
gold AS (
    SELECT window_date AS day, batch_id, window_start, customer_id,
           sum(transaction_count) AS n, sum(total_revenue) AS revenue
    FROM stored_gold GROUP BY ALL
)
SELECT day,
       coalesce(sum(silver.n), 0)::BIGINT AS silver_transactions,
       coalesce(sum(gold.n), 0)::BIGINT AS gold_transactions,
       coalesce(sum(silver.revenue), 0) AS silver_revenue,
       coalesce(sum(gold.revenue), 0) AS gold_revenue,
       count(*) FILTER (
           silver.n IS DISTINCT FROM gold.n
           OR (silver.revenue <> gold.revenue AND abs(silver.revenue - gold.revenue) > 0.0001)
       ) AS mismatched_cells
FROM silver FULL JOIN gold USING (day, batch_id, window_start, customer_id)
GROUP BY day
