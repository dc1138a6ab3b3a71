SELECT transaction_date, revenue_type, count(*) AS transactions,
       sum(transaction_amount)::DECIMAL(22, 2) AS total_revenue
FROM {silver_revenue}
WHERE transaction_date >= DATE '2021-01-01' AND transaction_date <= DATE '2026-01-01'
GROUP BY ALL
