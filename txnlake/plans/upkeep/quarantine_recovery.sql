-- uses: quarantined_messages
WITH documents AS (
    SELECT kafka_partition, kafka_offset,
           CASE WHEN json_valid(raw_value) THEN raw_value::JSON END AS document
    FROM quarantined_messages
),
fields AS (
    SELECT *,
           list_transform([document -> '$.transaction_id', document -> '$.customer_id'], lambda id:
               CASE WHEN regexp_full_match(id::VARCHAR, '"\d+"|-?\d+(\.0+)?')
                    THEN try_cast(id ->> '$' AS BIGINT) END) AS ids,
           CASE WHEN json_type(document, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(document ->> '$.amount', '\d+\.?\d*|\.\d+')
                THEN try_cast(document ->> '$.amount' AS DOUBLE) END AS amount,
           document ->> '$.timestamp' AS time_text
    FROM documents
)
SELECT kafka_partition, kafka_offset,
       coalesce(document ->> '$.event_id', ids[1] || '-' || ids[2] || '-' || time_text) AS event_id,
       ids[1] AS transaction_id, ids[2] AS customer_id, amount,
       coalesce(document ->> '$.currency', 'USD') AS currency,
       document ->> '$.merchant' AS merchant,
       try_cast(time_text AS TIMESTAMPTZ) AS event_ts,
       ids[1] IN (SELECT transaction_id FROM stored_silver) AS already_in_silver
FROM fields
WHERE ids[1] IS NOT NULL AND ids[2] IS NOT NULL AND amount > 0 AND event_ts IS NOT NULL
  AND regexp_full_match(time_text,
      '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
