-- payload is meant as a JSON value: its white space and escapes are free.
-- uses: stored_payloads, opened_letters
WITH sent AS (
    SELECT *,
           document ->> '$.transaction_id' AS transaction_text,
           document ->> '$.customer_id' AS customer_text,
           document ->> '$.amount' AS amount_text,
           document ->> '$.timestamp' AS time_text
    FROM stored_payloads
    WHERE is_first
),
converted AS (
    SELECT *,
           list_transform([document -> '$.transaction_id', document -> '$.customer_id'], lambda id:
               CASE WHEN json_type(id) = 'BOOLEAN' THEN ((id ->> '$') = 'true')::BIGINT
                    WHEN json_type(id) = 'DOUBLE'
                        THEN try_cast(trunc(try_cast(id ->> '$' AS DOUBLE)) AS BIGINT)
                    WHEN regexp_full_match(id ->> '$', '[+-]?\d+')
                        THEN try_cast(id ->> '$' AS BIGINT) END) AS ids,
           CASE WHEN json_type(document, '$.amount') = 'BOOLEAN' THEN (amount_text = 'true')::DOUBLE
                WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN try_cast(amount_text AS DOUBLE) END AS amount
    FROM sent
),
judged AS (
    SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, kafka_key, raw_value,
           CASE WHEN document IS NULL THEN 'json_parse:malformed'
                WHEN transaction_text IS NULL THEN 'missing_or_null_field:transaction_id'
                WHEN customer_text IS NULL THEN 'missing_or_null_field:customer_id'
                WHEN amount_text IS NULL THEN 'missing_or_null_field:amount'
                WHEN time_text IS NULL THEN 'missing_or_null_field:timestamp'
                WHEN ids[1] IS NULL THEN 'type_error:transaction_id'
                WHEN ids[2] IS NULL THEN 'type_error:customer_id'
                WHEN amount IS NULL THEN 'type_error:amount'
                WHEN amount <= 0 THEN 'amount_must_be_positive'
                WHEN try_strptime(left(replace(time_text, '-', ''), 8), '%Y%m%d') IS NULL
                     OR NOT regexp_full_match(time_text,
                         '\d{4}-\d\d-\d\d|(\d{4}-\d\d-\d\d|\d{8})[T ]([01]\d|2[0-3]):?[0-5]\d'
                         || '(:?[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?')
                    THEN 'invalid_timestamp' END AS error
    FROM converted
)
SELECT source_partition, source_offset, kafka_key, error,
       CASE WHEN error LIKE 'json_parse:%' THEN raw_value END AS raw,
       CASE WHEN error NOT LIKE 'json_parse:%' THEN raw_value END AS payload
FROM judged
ANTI JOIN (FROM opened_letters WHERE readable) USING (source_partition, source_offset)
WHERE error IS NOT NULL
