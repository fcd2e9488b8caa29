-- uses: checked_messages, silver_refine, gold_minute_metrics
WITH landed AS (
    SELECT batch_id, count(*) AS bronze_rows, count(failure_reason) AS quarantine_rows
    FROM checked_messages GROUP BY ALL
),
silver AS (SELECT batch_id, count(*) AS n FROM silver_refine GROUP BY ALL),
gold AS (
    SELECT batch_id, count(*) AS n, sum(total_revenue) AS revenue
    FROM gold_minute_metrics GROUP BY ALL
)
SELECT batch_id,
       CASE WHEN silver.n IS NULL THEN 'no_valid_rows' ELSE 'written' END AS status,
       bronze_rows,
       quarantine_rows,
       coalesce(silver.n, 0) AS silver_rows,
       coalesce(gold.n, 0) AS gold_rows,
       coalesce(gold.revenue, 0) AS revenue
FROM landed LEFT JOIN silver USING (batch_id) LEFT JOIN gold USING (batch_id)
