-- uses: message_texts
WITH fields AS (
    SELECT kafka_ingest_ts, unnest(json_keys(document)) AS field,
           unnest(json_type(document, '$.*')) AS kind
    FROM message_texts
    WHERE json_type(document) = 'OBJECT' AND try(decode(kafka_value)) IS NOT NULL
)
SELECT field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(kafka_ingest_ts) AS first_seen, max(kafka_ingest_ts) AS last_seen,
       field IN ('transaction_id', 'customer_id', 'amount', 'currency', 'merchant', 'timestamp',
                 'event_id') AS in_schema
FROM fields
GROUP BY ALL
