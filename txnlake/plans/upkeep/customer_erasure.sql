-- uses: stored_payloads
WITH dormant AS (
    SELECT customer_id FROM stored_silver
    GROUP BY customer_id HAVING max(event_ts) < TIMESTAMPTZ '2025-03-04 00:00:00+00'
),
layers AS (
    SELECT 'bronze' AS layer, event_date AS layer_date, kafka_key,
           CASE WHEN json_type(document, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.customer_id' AS BIGINT) END AS customer_id
    FROM stored_payloads
    UNION ALL SELECT 'quarantine', event_date, kafka_key, customer_id FROM stored_quarantine
    UNION ALL SELECT 'silver', event_date, NULL, customer_id FROM stored_silver
    UNION ALL SELECT 'gold', window_date, NULL, customer_id FROM stored_gold
)
SELECT layer, layer_date,
       count(*) AS rows_before,
       count(*) FILTER (named.customer_id IS NULL AND keyed.customer_id IS NULL) AS rows_after,
       len(list_distinct(list(named.customer_id) || list(keyed.customer_id))) AS customers_erased
FROM layers
LEFT JOIN dormant named ON layers.customer_id = named.customer_id
LEFT JOIN dormant keyed ON layers.kafka_key = keyed.customer_id::VARCHAR
GROUP BY layer, layer_date
