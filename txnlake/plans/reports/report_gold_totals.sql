SELECT sum(total_revenue) AS revenue_sum_of_windows,
       sum(transaction_count)::BIGINT AS txn_sum_of_windows
FROM stored_gold
