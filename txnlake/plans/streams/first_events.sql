-- The first valid message of each event id over the whole topic.
-- uses: valid_events
SELECT * FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset) = 1
