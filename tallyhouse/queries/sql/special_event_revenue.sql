SELECT special_event, year AS event_year, count(DISTINCT date_key) AS event_days,
       count(transaction_date) AS transactions,
       coalesce(sum(transaction_amount), 0)::DECIMAL(22, 2) AS total_revenue,
       total_revenue / event_days AS revenue_per_day
FROM {silver_dim_date} LEFT JOIN {silver_revenue} ON transaction_date = date_key
WHERE special_event IS NOT NULL
GROUP BY special_event, year
