SELECT CASE grouping(revenue_type, retail_revenue_source)
           WHEN 0 THEN 'channel' WHEN 1 THEN 'type' ELSE 'all' END AS total_level,
       revenue_type, retail_revenue_source, count(*) AS transactions,
       sum(transaction_amount)::DECIMAL(22, 2) AS total_revenue,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM {silver_revenue}
GROUP BY ROLLUP (revenue_type, retail_revenue_source)
