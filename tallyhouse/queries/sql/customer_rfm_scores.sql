SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT cust_num, last_order_date, cust_total_orders AS order_count,
           coalesce(cust_total_spend, 0) AS total_spend
    FROM {stream_customer_value}
    WHERE last_order_date IS NOT NULL
)
