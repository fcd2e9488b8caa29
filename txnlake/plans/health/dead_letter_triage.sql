-- uses: opened_letters
SELECT kafka_ingest_ts::DATE AS day,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN starts_with(error, 'missing_or_null_field:') THEN error
            ELSE split_part(error, ':', 1) END AS error_class,
       count(*) AS letters,
       count(DISTINCT (source_partition, source_offset)) FILTER (readable) AS source_messages
FROM opened_letters
GROUP BY ALL
