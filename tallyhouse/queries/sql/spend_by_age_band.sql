SELECT CASE WHEN cust_birth_date IS NULL OR cust_birth_date > DATE '2026-08-15'
                 OR cust_birth_date = DATE '1900-01-01' THEN 'Unknown'
            WHEN cust_birth_date > DATE '2001-08-15' THEN 'Under 25'
            WHEN cust_birth_date > DATE '1991-08-15' THEN '25-34'
            WHEN cust_birth_date > DATE '1981-08-15' THEN '35-44'
            WHEN cust_birth_date > DATE '1971-08-15' THEN '45-54'
            WHEN cust_birth_date > DATE '1961-08-15' THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS customers, sum(cust_total_orders)::BIGINT AS total_orders,
       coalesce(sum(cust_total_spend), 0)::DECIMAL(22, 2) AS total_spend,
       total_spend / customers AS spend_per_customer
FROM {gold_customer_summary}
GROUP BY age_band
