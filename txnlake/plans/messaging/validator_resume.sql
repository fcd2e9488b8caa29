-- uses: validated_messages, committed_offsets
WITH placed AS (
    SELECT m.*, c.committed_offset, coalesce(kafka_offset >= committed_offset, true) AS is_read
    FROM validated_messages m
    LEFT JOIN committed_offsets c
           ON c.kafka_partition = m.kafka_partition AND c.group_name = 'transaction-validators'
)
SELECT kafka_partition, committed_offset AS resumed_from,
       count(*) FILTER (is_read AND error IS NULL) AS valid_count,
       count(error) FILTER (is_read) AS invalid_count,
       coalesce(max(kafka_offset) FILTER (is_read) + 1, committed_offset) AS next_offset
FROM placed
GROUP BY kafka_partition, committed_offset
