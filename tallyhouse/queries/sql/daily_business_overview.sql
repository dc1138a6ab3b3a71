SELECT date_key, special_event,
       (SELECT coalesce(sum(transaction_amount), 0)::DECIMAL(22, 2) FROM {silver_revenue}
        WHERE transaction_date = date_key) AS revenue,
       (SELECT count(DISTINCT order_num) FROM order_details WHERE order_date = date_key)
           AS order_count,
       (SELECT count(DISTINCT cust_num) FROM order_details WHERE order_date = date_key)
           AS customers,
       (SELECT coalesce(sum(order_total), 0)::DECIMAL(22, 2) FROM order_details
        WHERE order_date = date_key) AS order_sales,
       (SELECT coalesce(sum(reach), 0)::BIGINT FROM {silver_social_days}
        WHERE metric_date = date_key) AS social_reach,
       (SELECT count(*) FROM email_campaigns WHERE send_date::DATE = date_key) AS campaigns,
       (SELECT coalesce(sum(total_recipients), 0)::BIGINT FROM email_campaigns
        WHERE send_date::DATE = date_key) AS email_recipients
FROM {silver_dim_date}
