WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY cust_num))::DATE
                  AS cohort_month
    FROM order_details
    WHERE cust_num IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT cust_num) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT cust_num) AS active_customers,
       active_customers / cohort_size AS retention_rate,
       coalesce(sum(order_total), 0)::DECIMAL(22, 2) AS spend
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
