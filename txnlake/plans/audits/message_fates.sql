-- uses: checked_messages, valid_events
WITH by_event AS (
    SELECT *, row_number() OVER same AS place, first(kafka_partition) OVER same AS kept_partition,
           first(kafka_offset) OVER same AS kept_offset
    FROM valid_events
    WHERE micros_behind <= 600000000
    WINDOW same AS (
        PARTITION BY batch_id, event_id ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset)
),
by_transaction AS (
    SELECT kafka_partition, kafka_offset, row_number() OVER same AS place,
           first(kafka_partition) OVER same AS kept_partition,
           first(kafka_offset) OVER same AS kept_offset
    FROM by_event
    WHERE by_event.place = 1
    WINDOW same AS (
        PARTITION BY batch_id, transaction_id
        ORDER BY kafka_ingest_ts, kafka_partition, kafka_offset)
)
SELECT kafka_partition, kafka_offset, m.batch_id,
       CASE WHEN m.failure_reason IS NOT NULL THEN 'quarantined'
            WHEN e.place IS NULL THEN 'late'
            WHEN e.place > 1 THEN 'duplicate_event'
            WHEN t.place > 1 THEN 'duplicate_transaction'
            ELSE 'silver' END AS fate,
       CASE WHEN e.place > 1 THEN e.kept_partition WHEN t.place > 1 THEN t.kept_partition END
           AS kept_partition,
       CASE WHEN e.place > 1 THEN e.kept_offset WHEN t.place > 1 THEN t.kept_offset END
           AS kept_offset
FROM checked_messages m
LEFT JOIN by_event e USING (kafka_partition, kafka_offset)
LEFT JOIN by_transaction t USING (kafka_partition, kafka_offset)
