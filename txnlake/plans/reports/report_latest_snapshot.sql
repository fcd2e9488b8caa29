-- uses: batch_snapshots
SELECT * EXCLUDE (batch_id) FROM batch_snapshots ORDER BY batch_id DESC LIMIT 1
