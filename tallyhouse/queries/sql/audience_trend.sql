SELECT nullif(upper(rtrim(email_audience, ' ')), '') AS audience,
       date_trunc('month', send_date)::DATE AS month_start, count(*) AS campaigns,
       sum(total_recipients)::BIGINT AS recipients,
       sum(successful_deliveries)::BIGINT AS deliveries,
       sum(email_unsubscribes)::BIGINT AS unsubscribes,
       deliveries / nullif(recipients, 0) AS delivery_rate,
       sum(total_bounces) / nullif(recipients, 0) AS bounce_rate,
       sum(unique_opens) / nullif(deliveries, 0) AS open_rate,
       sum(unique_clicks) / nullif(deliveries, 0) AS click_rate,
       sum(unique_clicks) / nullif(sum(unique_opens), 0) AS ctor
FROM {silver_email_campaigns}
WHERE send_date <> DATE '1900-01-01'
GROUP BY audience, month_start
