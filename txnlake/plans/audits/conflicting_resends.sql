-- uses: valid_events
SELECT event_id,
       count(*) AS messages,
       concat_ws(',',
           CASE WHEN count(DISTINCT transaction_id) > 1 THEN 'transaction_id' END,
           CASE WHEN count(DISTINCT customer_id) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT amount) > 1 THEN 'amount' END,
           CASE WHEN count(DISTINCT currency) > 1 THEN 'currency' END,
           CASE WHEN count(DISTINCT [merchant]) > 1 THEN 'merchant' END,
           CASE WHEN count(DISTINCT event_ts) > 1 THEN 'event_ts' END) AS fields,
       min(amount) AS min_amount,
       max(amount) AS max_amount,
       min(kafka_ingest_ts) AS first_seen,
       max(kafka_ingest_ts) AS last_seen
FROM valid_events
GROUP BY event_id
HAVING fields <> ''
