SELECT page, data_set, row_count, total::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'revenue_detail', 'revenue_trend', count(*), sum(total_revenue)
        FROM {revenue_trend}
    UNION ALL SELECT 'revenue_detail', 'revenue_year_over_year', count(*), sum(total_revenue)
        FROM {revenue_year_over_year}
    UNION ALL SELECT 'revenue_detail', 'special_event_revenue', count(*), sum(total_revenue)
        FROM {special_event_revenue}
    UNION ALL SELECT 'revenue_detail', 'lifetime_revenue_totals', count(*), sum(total_revenue)
        FROM {lifetime_revenue_totals}
    UNION ALL SELECT 'customer_insight', 'spend_by_age_band', count(*), sum(total_spend)
        FROM {spend_by_age_band}
    UNION ALL SELECT 'customer_insight', 'spend_by_segment', count(*), sum(total_spend)
        FROM {spend_by_segment}
    UNION ALL SELECT 'customer_insight', 'spend_by_tenure_band', count(*), sum(total_spend)
        FROM {spend_by_tenure_band}
    UNION ALL SELECT 'customer_insight', 'top_customers', count(*), sum(cust_total_spend)
        FROM {top_customers}
    UNION ALL SELECT 'customer_insight', 'customer_retention_flags', count(*), sum(cust_total_orders)
        FROM {customer_retention_flags}
    UNION ALL SELECT 'customer_map', 'top_cities', count(*), sum(order_count)
        FROM {top_cities}
    UNION ALL SELECT 'social_media', 'social_engagement_trend', count(*), sum(reach)
        FROM {social_engagement_trend}
    UNION ALL SELECT 'email_marketing', 'campaign_performance', count(*), sum(successful_deliveries)
        FROM {campaign_performance}
    UNION ALL SELECT 'email_marketing', 'top_campaigns', count(*), sum(successful_deliveries)
        FROM {top_campaigns}
    UNION ALL SELECT 'email_marketing', 'audience_trend', count(*), sum(deliveries)
        FROM {audience_trend}
    UNION ALL SELECT 'product_metrics', 'gold_product_summary', count(*), sum(total_prod_revenue)
        FROM {gold_product_summary}
    UNION ALL SELECT 'product_metrics', 'top_products', count(*), sum(total_prod_revenue)
        FROM {top_products}
    UNION ALL SELECT 'product_metrics', 'product_inventory_status', count(*), sum(days_since_sale)
        FROM {product_inventory_status}
) AS data_sets(page, data_set, row_count, total)
