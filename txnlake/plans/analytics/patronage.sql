-- The distinct pairs of a customer and a merchant whom they paid.
SELECT DISTINCT customer_id, merchant FROM stored_silver WHERE merchant <> ''
