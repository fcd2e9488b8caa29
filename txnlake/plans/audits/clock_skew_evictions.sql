-- uses: valid_events
WITH flagged AS (
    SELECT *, event_ts > kafka_ingest_ts + INTERVAL 1 MINUTE AS future,
           micros_behind > 600000000 AS late
    FROM valid_events
),
judged AS (
    SELECT *, late AND NOT future AND event_ts + INTERVAL 10 MINUTE
                  >= max(event_ts) FILTER (NOT future) OVER (PARTITION BY batch_id) AS evicted
    FROM flagged
)
SELECT batch_id, count(*) FILTER (future) AS future_messages, max(event_ts) AS newest_event_ts,
       count(*) FILTER (late) AS late_messages, count(*) FILTER (evicted) AS evicted_messages,
       coalesce(sum(amount) FILTER (evicted), 0) AS evicted_revenue
FROM judged
GROUP BY batch_id
HAVING bool_or(future)
