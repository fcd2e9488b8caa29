WITH known AS (
    SELECT transaction_id AS id FROM stored_silver
    UNION
    SELECT transaction_id FROM stored_quarantine WHERE transaction_id IS NOT NULL
),
neighbours AS (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM known)
SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS missing_ids
FROM neighbours
WHERE next_id - id > 1
