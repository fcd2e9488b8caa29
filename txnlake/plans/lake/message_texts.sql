-- The topic's messages with key and value as text. Each ill-formed byte sequence becomes U+FFFD.
WITH fields AS (
    SELECT kafka_partition, kafka_offset, 'key' AS part, kafka_key AS bytes FROM topic_messages
    UNION ALL
    SELECT kafka_partition, kafka_offset, 'value', kafka_value FROM topic_messages
),
decoded AS (
    SELECT kafka_partition, kafka_offset, part, coalesce(
        try(decode(bytes)),
        -- Cut the bytes into whole characters, longest beginnings of one, and stray bytes.
        array_to_string(list_transform(
            regexp_extract_all(hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
                || '|..'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')
    ) AS text
    FROM fields
)
SELECT m.*, k.text AS key_text, v.text AS raw_value,
       -- DuckDB tolerates a comma before a closing bracket, which JSON does not.
       CASE WHEN json_valid(v.text) AND NOT regexp_matches(
                regexp_replace(v.text, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
            THEN v.text::JSON END AS document
FROM topic_messages m
JOIN decoded k USING (kafka_partition, kafka_offset)
JOIN decoded v USING (kafka_partition, kafka_offset)
WHERE k.part = 'key' AND v.part = 'value'
