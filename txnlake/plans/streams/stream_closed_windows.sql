-- uses: first_events
WITH sound AS (SELECT * FROM first_events WHERE event_ts <= kafka_ingest_ts + INTERVAL 1 MINUTE)
SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       customer_id, count(*) AS transaction_count, sum(amount) AS total_revenue,
       avg(amount) AS avg_transaction_value
FROM sound
WHERE window_end <= (SELECT max(event_ts) FROM sound) - INTERVAL 10 MINUTE
GROUP BY ALL
