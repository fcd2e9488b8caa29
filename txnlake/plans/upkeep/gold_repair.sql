-- uses: silver_messages
WITH wanted AS (
    SELECT batch_id, date_trunc('minute', event_ts) AS window_start, customer_id,
           count(*) AS n, sum(amount) AS revenue
    FROM silver_messages GROUP BY ALL
),
stored AS (
    SELECT batch_id, window_start, customer_id, count(*) AS copies,
           min(transaction_count) AS n, min(total_revenue) AS revenue
    FROM stored_gold GROUP BY ALL
)
SELECT batch_id, window_start, customer_id,
       CASE WHEN stored.n IS NULL THEN 'insert'
            WHEN wanted.n IS NULL THEN 'delete'
            ELSE 'replace' END AS action,
       coalesce(copies, 0) AS removed_rows,
       wanted.n AS transaction_count,
       wanted.revenue AS total_revenue
FROM wanted FULL JOIN stored USING (batch_id, window_start, customer_id)
WHERE copies > 1
   OR wanted.n IS DISTINCT FROM stored.n
   OR (wanted.revenue <> stored.revenue AND abs(wanted.revenue - stored.revenue) > 0.0001)
