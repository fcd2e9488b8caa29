WITH messages AS (
    SELECT min(bronze_ingest_ts)::DATE AS day, false AS rejected
    FROM stored_silver GROUP BY kafka_partition, kafka_offset
    UNION ALL
    SELECT min(bronze_ingest_ts)::DATE, true
    FROM stored_quarantine GROUP BY kafka_partition, kafka_offset
),
days AS (SELECT day, count(*) AS n, count(*) FILTER (rejected) AS bad FROM messages GROUP BY day),
compared AS (
    SELECT *, sum(n) OVER prior AS prior_n, sum(bad) OVER prior AS prior_bad
    FROM days
    WINDOW prior AS (
        ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT day, n - bad AS clean_messages, bad AS rejected_messages, bad / n AS reject_rate,
       prior_bad / prior_n AS prior_rate,
       coalesce(2 * bad * prior_n > 3 * prior_bad * n, false) AS jumped
FROM compared
