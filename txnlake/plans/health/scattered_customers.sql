-- uses: valid_events
WITH main AS (
    SELECT customer_id, kafka_partition AS main_partition
    FROM valid_events
    GROUP BY customer_id, kafka_partition
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, kafka_partition) = 1
)
SELECT customer_id,
       count(*) AS messages,
       count(DISTINCT kafka_partition) AS partitions,
       main_partition,
       count(*) FILTER (kafka_partition <> main_partition) AS stray_messages,
       count(*) FILTER (kafka_key IS DISTINCT FROM
           CASE WHEN customer_id = 0 THEN 'unknown' ELSE customer_id::VARCHAR END
       ) AS wrongly_keyed_messages
FROM valid_events JOIN main USING (customer_id)
GROUP BY customer_id, main_partition
HAVING partitions > 1 OR wrongly_keyed_messages > 0
