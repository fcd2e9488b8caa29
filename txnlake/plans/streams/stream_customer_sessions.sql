-- uses: first_events
WITH paused AS (
    SELECT customer_id, event_ts, amount,
           event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)
                      + INTERVAL 5 MINUTE AS after_pause
    FROM first_events
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_ts) AS run
    FROM paused
)
SELECT customer_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS transactions,
       sum(amount) AS revenue
FROM numbered
GROUP BY customer_id, run
