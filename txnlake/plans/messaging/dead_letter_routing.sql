-- payload is meant as a JSON value: its white space and escapes are free.
-- uses: validated_messages
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, key_text AS kafka_key,
       error,
       CASE WHEN error LIKE 'json_parse:%' THEN raw_value END AS raw,
       CASE WHEN error NOT LIKE 'json_parse:%' THEN raw_value END AS payload
FROM validated_messages
WHERE error IS NOT NULL
