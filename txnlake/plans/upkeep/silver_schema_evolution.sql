-- uses: stored_payloads, silver_messages, silver_refine, message_texts
WITH sourced AS (
    SELECT 'stored' AS origin, s.*, b.document
    FROM silver_messages s
    LEFT JOIN (FROM stored_payloads WHERE is_first) b USING (kafka_partition, kafka_offset)
    UNION ALL BY NAME
    SELECT 'topic' AS origin, s.*, m.document
    FROM silver_refine s JOIN message_texts m USING (kafka_partition, kafka_offset)
)
SELECT origin, kafka_partition, kafka_offset, transaction_id, customer_id, amount, event_date,
       CASE WHEN json_type(document, '$.device.kind') = 'VARCHAR'
            THEN document ->> '$.device.kind' END AS device_kind,
       CASE WHEN json_type(document, '$.device.build') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.device.build' AS BIGINT) END AS device_build,
       CASE WHEN json_type(document, '$.tags') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(document, '$.tags[*]'))
            THEN document ->> '$.tags[*]' END AS tags,
       CASE WHEN json_type(document, '$.contactless') = 'BOOLEAN'
            THEN (document ->> '$.contactless') = 'true' END AS contactless
FROM sourced
