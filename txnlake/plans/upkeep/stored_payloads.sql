-- Every row of stored Bronze with its payload as JSON, and whether it is the message's first attempt.
SELECT *,
       CASE WHEN json_valid(raw_value) AND NOT regexp_matches(
                regexp_replace(raw_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
            THEN raw_value::JSON END AS document,
       row_number() OVER (
           PARTITION BY kafka_partition, kafka_offset ORDER BY bronze_ingest_ts) = 1 AS is_first
FROM stored_bronze
