SELECT (row_number() OVER (ORDER BY cust_total_spend DESC, cust_num))::INT AS spend_rank,
       cust_num, cust_full_name, cust_total_orders, cust_total_spend, cust_engagement_status
FROM {gold_customer_summary}
WHERE cust_total_spend IS NOT NULL
QUALIFY spend_rank <= 10
