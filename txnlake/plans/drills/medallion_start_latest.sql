-- uses: layer_rows
SELECT kafka_partition,
       count(*) FILTER (layer = 'bronze' AND early) AS skipped_messages,
       count(*) FILTER (layer = 'bronze' AND NOT early) AS bronze_rows,
       count(*) FILTER (layer = 'quarantine' AND NOT early) AS quarantine_rows,
       count(*) FILTER (layer = 'silver' AND NOT early) AS silver_rows,
       min(kafka_offset) FILTER (NOT early) AS first_offset,
       max(kafka_offset) FILTER (NOT early) AS last_offset
FROM layer_rows
WHERE layer <> 'gold'
GROUP BY ALL
