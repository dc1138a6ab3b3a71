SELECT grain, date_trunc(grain, transaction_date)::DATE AS period_start, revenue_type,
       retail_revenue_source, count(*) AS transactions,
       sum(transaction_amount)::DECIMAL(22, 2) AS total_revenue
FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM {silver_revenue})
WHERE transaction_date IS NOT NULL
GROUP BY ALL
