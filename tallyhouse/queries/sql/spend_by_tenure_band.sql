SELECT CASE WHEN cust_tenure_days IS NULL THEN 'Unknown' WHEN cust_tenure_days = 0 THEN '0'
            WHEN cust_tenure_days <= 364 THEN '1-364' WHEN cust_tenure_days <= 729 THEN '365-729'
            ELSE '730+' END AS tenure_band,
       count(*) AS customers, sum(cust_total_orders)::BIGINT AS total_orders,
       coalesce(sum(cust_total_spend), 0)::DECIMAL(22, 2) AS total_spend,
       total_spend / customers AS spend_per_customer
FROM {gold_customer_summary}
GROUP BY tenure_band
