-- uses: committed_offsets
WITH views AS (
    SELECT kafka_partition, kafka_offset, kafka_ingest_ts,
           unnest((SELECT list(DISTINCT group_name) FROM group_offsets)) AS group_name
    FROM topic_messages
),
placed AS (
    SELECT *, coalesce(kafka_offset >= committed_offset, true) AS unread
    FROM views LEFT JOIN committed_offsets USING (group_name, kafka_partition)
)
SELECT group_name, kafka_partition, committed_offset, max(kafka_offset) + 1 AS end_offset,
       count(*) FILTER (unread) AS unread_messages,
       min(kafka_ingest_ts) FILTER (unread) AS oldest_unread_ts,
       coalesce(committed_offset < min(kafka_offset), false) AS expired
FROM placed
GROUP BY group_name, kafka_partition, committed_offset
