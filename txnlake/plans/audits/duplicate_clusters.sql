WITH RECURSIVE links AS (
    SELECT DISTINCT a.transaction_id AS here, b.transaction_id AS there
    FROM stored_silver a JOIN stored_silver b USING (event_id)
    WHERE a.transaction_id <> b.transaction_id
),
reachable AS (
    SELECT here, here AS there FROM links
    UNION
    SELECT r.here, l.there FROM reachable r JOIN links l ON l.here = r.there
),
members AS (SELECT here AS transaction_id, min(there) AS cluster_id FROM reachable GROUP BY here),
clusters AS (
    SELECT cluster_id, count(DISTINCT transaction_id) AS cluster_transactions,
           count(DISTINCT event_id) AS cluster_events
    FROM members JOIN stored_silver USING (transaction_id)
    GROUP BY cluster_id
)
SELECT transaction_id, cluster_id, cluster_transactions, cluster_events
FROM members JOIN clusters USING (cluster_id)
