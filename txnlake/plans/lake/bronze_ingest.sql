-- uses: checked_messages
SELECT * EXCLUDE (event_ts, failure_reason, batch_id) FROM checked_messages
