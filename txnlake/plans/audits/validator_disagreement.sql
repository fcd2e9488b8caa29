-- uses: checked_messages, validator_verdicts
SELECT coalesce(failure_reason, 'valid') AS lake_outcome,
       coalesce(error, 'accepted') AS validator_outcome,
       count(*) AS messages,
       (failure_reason IS NULL) <> (error IS NULL) AS disagree,
       min(kafka_partition) AS example_partition,
       first(kafka_offset ORDER BY kafka_partition, kafka_offset) AS example_offset
FROM checked_messages JOIN validator_verdicts USING (kafka_partition, kafka_offset)
GROUP BY ALL
