-- uses: valid_events
WITH transactions AS (SELECT min(micros_behind) AS best FROM valid_events GROUP BY transaction_id)
SELECT bound_minutes,
       count(amount) AS dropped_messages,
       coalesce(sum(amount), 0) AS dropped_revenue,
       count(amount) / (SELECT nullif(count(*), 0) FROM valid_events) AS dropped_share,
       (SELECT count(*) FROM transactions WHERE best > bound_minutes * 60000000::BIGINT)
           AS lost_transactions
FROM (SELECT unnest([1, 2, 5, 10, 30, 60, 1440]) AS bound_minutes)
LEFT JOIN valid_events ON micros_behind > bound_minutes * 60000000::BIGINT
GROUP BY bound_minutes
