WITH favourites AS (
    SELECT DISTINCT ON (cust_num) cust_num, p.prod_sku AS cust_top_product
    FROM order_details AS l
    LEFT JOIN {silver_dim_products} AS p ON p.prod_sku = upper(rtrim(l.prod_sku, ' '))
    GROUP BY cust_num, p.prod_sku
    ORDER BY count(*) DESC, p.prod_sku NULLS LAST
),
means AS (
    SELECT cust_num, ((sum(order_total) * 10000000)::HUGEINT // count(order_total)
                      * 0.0000001)::DECIMAL(16, 6) AS cust_avg_spend_per_order
    FROM order_details
    GROUP BY cust_num
)
SELECT cust_num, cust_status, cust_full_name, cust_birth_date, cust_zip, cust_total_orders,
       cust_total_spend, cust_avg_spend_per_order, active_since AS first_order_date,
       c.last_order_date, cust_tenure_days, cust_ltv_bucket,
       CASE WHEN c.last_order_date > DATE '2026-05-15' THEN 'Active'
            WHEN c.last_order_date > DATE '2025-08-15' THEN 'At Risk'
            ELSE 'Dormant' END AS cust_engagement_status,
       cust_top_product
FROM {silver_dim_customers} AS c
JOIN {stream_customer_value} USING (cust_num)
JOIN means USING (cust_num)
JOIN favourites USING (cust_num)
