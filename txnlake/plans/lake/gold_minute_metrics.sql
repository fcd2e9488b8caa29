-- uses: silver_refine
SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       customer_id,
       count(*) AS transaction_count,
       sum(amount) AS total_revenue,
       avg(amount) AS avg_transaction_value,
       batch_id,
       silver_processed_ts AS gold_processed_ts,
       event_date AS window_date
FROM silver_refine
GROUP BY ALL
