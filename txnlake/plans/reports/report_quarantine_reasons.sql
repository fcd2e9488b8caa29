SELECT failure_reason, count(*) AS n
FROM stored_quarantine
GROUP BY ALL
ORDER BY n DESC, failure_reason
