SELECT season, is_weekend, is_holiday, special_event IS NOT NULL AS has_event,
       count(DISTINCT date_key) AS day_count,
       coalesce(sum(daily.total_revenue), 0)::DECIMAL(22, 2) AS total_revenue,
       coalesce(sum(daily.total_revenue), 0) / day_count AS revenue_per_day
FROM {silver_dim_date} LEFT JOIN {gold_revenue_daily} AS daily ON transaction_date = date_key
WHERE date_key >= DATE '2021-01-01' AND date_key <= DATE '2026-01-01'
GROUP BY season, is_weekend, is_holiday, has_event
