SELECT view_name, row_count, total::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'vw_revenue_daily' AS view_name, count(*) AS row_count, sum(total_revenue) AS total
    FROM {gold_revenue_daily}
    UNION ALL
    SELECT 'fact_sm_data', count(*), sum(total_reach)::BIGINT FROM {gold_social_fact}
    UNION ALL
    SELECT 'vw_prod_summary', count(*), sum(total_prod_revenue) FROM {gold_product_summary}
    UNION ALL
    SELECT 'vw_cust_summary', count(*), sum(cust_total_spend) FROM {gold_customer_summary}
)
