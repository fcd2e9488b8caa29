-- Each consumer group's latest commit per partition.
SELECT group_name, kafka_partition, next_offset AS committed_offset
FROM group_offsets
QUALIFY row_number() OVER (
    PARTITION BY group_name, kafka_partition ORDER BY commit_ts DESC, next_offset DESC) = 1
