-- The valid messages with their defaults, and how far each lies behind its batch's newest.
-- uses: checked_messages
SELECT * REPLACE (
           coalesce(currency, 'USD') AS currency,
           coalesce(event_id, transaction_id || '-' || customer_id || '-' || "timestamp") AS event_id
       ),
       epoch_us(max(event_ts) OVER (PARTITION BY batch_id)) - epoch_us(event_ts) AS micros_behind
FROM checked_messages
WHERE failure_reason IS NULL
