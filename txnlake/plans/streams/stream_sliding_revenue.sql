-- uses: first_events
WITH copies AS (
    SELECT merchant, amount,
           date_trunc('minute', event_ts) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM first_events
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, merchant,
       count(*) AS transactions, sum(amount) AS revenue, max(amount) AS max_amount
FROM copies
GROUP BY ALL
