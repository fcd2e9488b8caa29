-- uses: silver_messages
WITH delays AS (
    SELECT silver_processed_ts::DATE AS day,
           (epoch_us(silver_processed_ts) - epoch_us(event_ts)) / 1e6 AS seconds
    FROM silver_messages
),
days AS (
    SELECT day, count(*) AS messages, list(seconds ORDER BY seconds) AS sorted,
           count(*) FILTER (seconds > 60) AS over_a_minute
    FROM delays GROUP BY day
)
SELECT day, messages,
       sorted[(50 * messages + 99) // 100] AS p50_seconds,
       sorted[(95 * messages + 99) // 100] AS p95_seconds,
       sorted[(99 * messages + 99) // 100] AS p99_seconds,
       sorted[messages] AS max_seconds,
       over_a_minute
FROM days
