WITH found AS (
    SELECT 'complete_customers' AS name FROM {review_complete_customers}
    UNION ALL SELECT finding FROM {review_revenue_labels}
    UNION ALL SELECT 'null_order_numbers' FROM {check_order_numbers}
    UNION ALL SELECT channel || '_repeated_dates' FROM {check_social_dates}
    UNION ALL SELECT channel || '_null_metrics' FROM {check_social_null_metrics}
    UNION ALL SELECT 'repeated_campaign_ids' FROM {check_campaign_ids}
    UNION ALL SELECT 'blank_campaigns' FROM {check_campaign_blanks}
)
SELECT check_name, count(name) AS findings,
       CASE WHEN check_name IN ('complete_customers', 'hospitality_revenue') THEN 'review'
            WHEN findings = 0 THEN 'pass' ELSE 'fail' END AS status
FROM unnest(['complete_customers', 'untyped_revenue', 'retail_without_source',
             'hospitality_revenue', 'null_order_numbers', 'facebook_repeated_dates',
             'instagram_repeated_dates', 'facebook_null_metrics', 'instagram_null_metrics',
             'repeated_campaign_ids', 'blank_campaigns']) AS checks(check_name)
LEFT JOIN found ON name = check_name
GROUP BY check_name
