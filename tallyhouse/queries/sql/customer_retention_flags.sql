SELECT cust_num, cust_total_orders, last_order_date, cust_total_orders >= 2 AS is_repeat,
       is_repeat AND coalesce(last_order_date > DATE '2025-08-15', false) AS is_retained
FROM {stream_customer_value}
