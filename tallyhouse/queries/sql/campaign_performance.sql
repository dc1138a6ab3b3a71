SELECT unique_id, email_audience, send_date, successful_deliveries,
       successful_deliveries / nullif(total_recipients, 0) AS delivery_rate,
       total_bounces / nullif(total_recipients, 0) AS bounce_rate,
       unique_opens / nullif(successful_deliveries, 0) AS open_rate,
       unique_clicks / nullif(successful_deliveries, 0) AS click_rate,
       unique_clicks / nullif(unique_opens, 0) AS ctor
FROM {silver_email_campaigns}
