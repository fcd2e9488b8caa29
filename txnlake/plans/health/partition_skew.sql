-- uses: message_texts
WITH loads AS (
    SELECT kafka_partition, count(*) AS messages,
           coalesce(sum(octet_length(kafka_value)), 0)::BIGINT AS value_bytes,
           count(*) / avg(count(*)) OVER () AS load_ratio,
           count(DISTINCT kafka_key) AS distinct_keys
    FROM topic_messages GROUP BY kafka_partition
),
top_keys AS (
    SELECT kafka_partition, key_text, count(*) AS n
    FROM message_texts WHERE kafka_key IS NOT NULL GROUP BY kafka_partition, kafka_key, key_text
    QUALIFY row_number() OVER (PARTITION BY kafka_partition ORDER BY count(*) DESC, kafka_key) = 1
)
SELECT loads.*, key_text AS top_key, coalesce(n, 0) AS top_key_messages
FROM loads LEFT JOIN top_keys USING (kafka_partition)
