-- message_value is meant as a JSON value: its white space and escapes are free.
-- uses: opened_letters
SELECT source_partition, source_offset,
       coalesce(try(decode(kafka_key)), replace(decode(kafka_key, 'replace'), '?', chr(65533)))
           AS message_key,
       payload::VARCHAR AS message_value, error, count(*) OVER source AS letters
FROM opened_letters
WHERE readable
WINDOW source AS (PARTITION BY source_partition, source_offset)
QUALIFY row_number() OVER (source ORDER BY kafka_partition, kafka_offset) = 1
    AND json_type(payload) = 'OBJECT'
