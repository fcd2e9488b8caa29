-- uses: report_gold_totals, report_gold_top_customers, report_gold_per_window
-- uses: report_silver_totals, report_silver_top_customers, report_silver_per_minute
-- uses: report_quarantine_reasons
SELECT report, "position"::INTEGER AS "position", customer_id, minute, failure_reason,
       transactions, revenue, avg_value, unique_customers
FROM (
    SELECT 'report_gold_totals' AS report, 1 AS "position", txn_sum_of_windows AS transactions,
           revenue_sum_of_windows AS revenue
    FROM report_gold_totals
    UNION ALL BY NAME
    SELECT 'report_gold_top_customers' AS report,
           row_number() OVER (ORDER BY round(revenue, 6) DESC, customer_id) AS "position",
           customer_id, transactions, revenue, avg_txn_value AS avg_value
    FROM report_gold_top_customers
    UNION ALL BY NAME
    SELECT 'report_gold_per_window' AS report,
           row_number() OVER (ORDER BY window_start DESC) AS "position",
           window_start AS minute, transactions, revenue, avg_transaction_value AS avg_value
    FROM report_gold_per_window
    UNION ALL BY NAME
    SELECT 'report_silver_totals' AS report, 1 AS "position", total_transactions AS transactions,
           total_revenue AS revenue, avg_transaction_value AS avg_value, unique_customers
    FROM report_silver_totals
    UNION ALL BY NAME
    SELECT 'report_silver_top_customers' AS report,
           row_number() OVER (ORDER BY revenue DESC, customer_id) AS "position",
           customer_id, transactions, revenue, avg_transaction_value AS avg_value
    FROM report_silver_top_customers
    UNION ALL BY NAME
    SELECT 'report_silver_per_minute' AS report,
           row_number() OVER (ORDER BY minute DESC) AS "position",
           minute, transactions, revenue, avg_transaction_value AS avg_value
    FROM report_silver_per_minute
    UNION ALL BY NAME
    SELECT 'report_quarantine_reasons' AS report,
           row_number() OVER (ORDER BY n DESC, failure_reason) AS "position",
           failure_reason, n AS transactions
    FROM report_quarantine_reasons
)
