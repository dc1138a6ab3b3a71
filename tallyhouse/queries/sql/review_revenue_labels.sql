SELECT CASE WHEN revenue_type IS NULL THEN 'untyped_revenue'
            WHEN revenue_type = 'Hospitality' THEN 'hospitality_revenue'
            WHEN revenue_type = 'Retail' AND retail_revenue_source IS NULL
                THEN 'retail_without_source' END AS finding, *
FROM {silver_revenue}
WHERE finding IS NOT NULL
