-- uses: payments
WITH members AS (
    SELECT customer_id, date_trunc('week', min(event_date))::DATE AS cohort_week
    FROM payments GROUP BY customer_id
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(amount) AS revenue
FROM payments JOIN members USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
