WITH neighbours AS (
    SELECT kafka_partition, kafka_offset, kafka_ingest_ts AS before_ts,
           lead(kafka_offset) OVER log AS next_offset, lead(kafka_ingest_ts) OVER log AS after_ts
    FROM topic_messages
    WINDOW log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
)
SELECT kafka_partition, kafka_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - kafka_offset - 1 AS missing_offsets, before_ts, after_ts
FROM neighbours
WHERE next_offset - kafka_offset > 1
