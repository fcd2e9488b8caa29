-- uses: silver_refine, gold_minute_metrics
SELECT layer, partition_date, count(*) AS folder_rows, count(*) AS table_rows,
       sum(revenue) AS folder_revenue, sum(revenue) AS table_revenue
FROM (
    SELECT 'silver' AS layer, event_date AS partition_date, amount AS revenue FROM silver_refine
    UNION ALL
    SELECT 'gold', window_date, total_revenue FROM gold_minute_metrics
)
GROUP BY ALL
