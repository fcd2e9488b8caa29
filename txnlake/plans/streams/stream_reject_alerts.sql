-- uses: checked_messages
WITH outcomes AS (
    SELECT date_trunc('minute', kafka_ingest_ts) AS minute, failure_reason, count(*) AS n
    FROM checked_messages GROUP BY ALL
),
minutes AS (
    SELECT minute, sum(n)::BIGINT AS messages,
           coalesce(sum(n) FILTER (failure_reason IS NOT NULL), 0)::BIGINT AS invalid_messages,
           first(failure_reason ORDER BY n DESC, failure_reason) FILTER (failure_reason IS NOT NULL)
               AS top_reason
    FROM outcomes GROUP BY minute
)
SELECT minute, messages, invalid_messages, invalid_messages / messages AS reject_rate, top_reason,
       messages >= 20 AND 4 * invalid_messages > messages AS alert
FROM minutes
