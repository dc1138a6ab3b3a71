SELECT transaction_date, transaction_amount,
       CASE revenue_type WHEN 'Hospitality' THEN 'Type A' WHEN 'Events' THEN 'Type B'
                         WHEN 'Retail' THEN 'Type C' END AS masked_type
FROM {silver_revenue}
