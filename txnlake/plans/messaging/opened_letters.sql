-- The stored dead letters with their fields, and whether they name an error and a source.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(kafka_value)))
                   THEN try(decode(kafka_value))::JSON END AS letter
    FROM dead_letters
),
fields AS (
    SELECT kafka_key, kafka_partition, kafka_offset, kafka_ingest_ts,
           CASE WHEN json_type(letter, '$.error') = 'VARCHAR' THEN letter ->> '$.error' END AS error,
           CASE WHEN json_type(letter, '$.source_partition') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(letter ->> '$.source_partition' AS INTEGER) END AS source_partition,
           CASE WHEN json_type(letter, '$.source_offset') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(letter ->> '$.source_offset' AS BIGINT) END AS source_offset,
           letter -> '$.payload' AS payload
    FROM documents
)
SELECT *,
       error IS NOT NULL AND source_partition IS NOT NULL AND source_offset IS NOT NULL AS readable
FROM fields
