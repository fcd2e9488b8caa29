-- uses: payments
WITH calendar AS (
    SELECT merchant,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM payments WHERE merchant <> '' GROUP BY merchant
),
series AS (
    SELECT c.merchant, day, count(amount) AS transactions, coalesce(sum(amount), 0) AS revenue
    FROM calendar c LEFT JOIN payments p ON p.merchant = c.merchant AND p.event_date = c.day
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER by_day AS running_revenue,
       avg(revenue) OVER (by_day ROWS 6 PRECEDING) AS mean_revenue_7d,
       lag(revenue, 7) OVER by_day AS revenue_week_before
FROM series
WINDOW by_day AS (PARTITION BY merchant ORDER BY day)
