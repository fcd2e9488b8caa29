-- uses: opened_letters
SELECT *
FROM (
    SELECT kafka_partition AS source_partition, kafka_offset AS source_offset,
           'quarantine' AS found_in, first(failure_reason ORDER BY bronze_ingest_ts) AS reason,
           count(*) AS copies
    FROM stored_quarantine GROUP BY ALL
    UNION ALL
    SELECT source_partition, source_offset, 'dead_letters',
           first(error ORDER BY kafka_partition, kafka_offset), count(*)
    FROM opened_letters WHERE readable GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY source_partition, source_offset) = 1
