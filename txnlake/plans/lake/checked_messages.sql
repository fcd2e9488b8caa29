-- Every message with its payload's fields and the first of the lake's rules that it breaks.
-- uses: message_texts
WITH parsed AS (
    SELECT key_text AS kafka_key, kafka_topic, kafka_partition, kafka_offset, kafka_ingest_ts,
           TIMESTAMPTZ '2025-04-03 00:00:00+00' AS bronze_ingest_ts,
           raw_value,
           CASE WHEN json_type(document, '$.transaction_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.transaction_id' AS BIGINT) END AS transaction_id,
           CASE WHEN json_type(document, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.customer_id' AS BIGINT) END AS customer_id,
           CASE WHEN json_type(document, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (document ->> '$.amount')::DOUBLE END AS amount,
           document ->> '$.currency' AS currency,
           document ->> '$.merchant' AS merchant,
           document ->> '$.timestamp' AS "timestamp",
           document ->> '$.event_id' AS event_id,
           batch_id
    FROM message_texts
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp",
                  '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
              THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_ts
    FROM parsed
)
SELECT * EXCLUDE (event_ts, batch_id),
       coalesce(event_ts, bronze_ingest_ts)::DATE AS event_date,
       event_ts,
       CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
            WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN amount IS NULL THEN 'null_amount'
            WHEN amount <= 0 THEN 'non_positive_amount'
            WHEN event_ts IS NULL THEN 'bad_timestamp' END AS failure_reason,
       batch_id
FROM timed
