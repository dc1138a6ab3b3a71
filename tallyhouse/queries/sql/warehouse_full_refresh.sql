-- The loaded feeds take the place of the typed tables of the same names.
WITH bank_transactions AS {bronze_bank_transactions},
order_details AS {bronze_order_details},
email_campaigns AS {bronze_email_campaigns},
social AS {bronze_social_days},
facebook_data(facebook_date, facebook_follows, facebook_interactions, facebook_link_clicks,
              facebook_reach, facebook_visits)
    AS (SELECT * EXCLUDE (channel) FROM social WHERE channel = 'facebook'),
instagram_data(instagram_date, instagram_follows, instagram_interaction, instagram_link_clicks,
               instagram_reach, instagram_visits)
    AS (SELECT * EXCLUDE (channel) FROM social WHERE channel = 'instagram'),
totals(layers, table_name, row_count, amount) AS (
    SELECT ['bronze'], 'bank_transactions', count(*), sum(bank_amount) FROM bank_transactions
    UNION ALL
    SELECT ['bronze', 'silver'], 'order_details', count(*), sum(order_total) FROM order_details
    UNION ALL SELECT ['bronze', 'silver'], 'email_campaigns', count(*), NULL FROM email_campaigns
    UNION ALL SELECT ['bronze', 'silver'], 'facebook_data', count(*), NULL FROM facebook_data
    UNION ALL SELECT ['bronze', 'silver'], 'instagram_data', count(*), NULL FROM instagram_data
    UNION ALL SELECT ['silver'], 'dim_customers', count(*), NULL FROM {silver_dim_customers}
    UNION ALL SELECT ['silver'], 'dim_products', count(*), NULL FROM {silver_dim_products}
    UNION ALL SELECT ['silver'], 'revenue', count(*), sum(transaction_amount) FROM {silver_revenue}
    UNION ALL
    SELECT ['silver'], 'special_events_calendar', count(*), NULL FROM special_events_calendar
    UNION ALL SELECT ['silver'], 'dim_date', count(*), NULL FROM {silver_dim_date}
    UNION ALL
    SELECT ['gold'], view_name, row_count, if(view_name = 'fact_sm_data', NULL, control_total)
    FROM {gold_publish}
)
SELECT unnest(layers) AS layer, table_name, row_count, amount::DECIMAL(22, 2) AS amount_total
FROM totals
