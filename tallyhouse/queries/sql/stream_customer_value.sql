SELECT cust_num, count(DISTINCT order_num) AS cust_total_orders,
       sum(order_total)::DECIMAL(22, 2) AS cust_total_spend, max(order_date) AS last_order_date,
       CASE WHEN cust_total_spend BETWEEN 1 AND 499 THEN 'Low Value'
            WHEN cust_total_spend BETWEEN 500 AND 999 THEN 'Mid Value'
            WHEN cust_total_spend >= 1000 THEN 'High Value' ELSE 'No Spend' END AS cust_ltv_bucket
FROM order_details
WHERE cust_num IS NOT NULL
GROUP BY cust_num
