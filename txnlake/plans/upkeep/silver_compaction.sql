-- uses: silver_messages
WITH stored AS (SELECT event_date, count(*) AS n, sum(amount) AS revenue FROM stored_silver GROUP BY 1),
kept AS (SELECT event_date, count(*) AS n, sum(amount) AS revenue FROM silver_messages GROUP BY 1)
SELECT event_date, stored.n AS rows_before, coalesce(kept.n, 0) AS rows_after,
       stored.revenue AS revenue_before, coalesce(kept.revenue, 0) AS revenue_after
FROM stored LEFT JOIN kept USING (event_date)
