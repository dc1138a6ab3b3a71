SELECT step_no, table_name, row_count, total::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 1 AS step_no, 'order_details' AS table_name, count(*) AS row_count,
           sum(order_total) AS total FROM order_details
    UNION ALL
    SELECT 2, 'dim_customers', count(*), sum(cust_tenure_days)::BIGINT FROM {silver_dim_customers}
    UNION ALL
    SELECT 3, 'dim_products', count(*), sum(prod_retail_price) FROM {silver_dim_products}
    UNION ALL
    SELECT 4, 'revenue', count(*), sum(transaction_amount) FROM {silver_revenue}
    UNION ALL
    SELECT 5, 'facebook_data', count(*), sum(facebook_follows)::BIGINT FROM facebook_data
    UNION ALL
    SELECT 6, 'instagram_data', count(*), sum(coalesce(instagram_follows, 0))::BIGINT
    FROM instagram_data
    UNION ALL
    SELECT 7, 'email_campaigns', count(*), sum(total_recipients)::BIGINT FROM email_campaigns
)
