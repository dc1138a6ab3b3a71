SELECT f[1] AS unique_id, f[2] AS email_title, f[3] AS email_subject, f[4] AS email_audience,
       f[5]::TIMESTAMP AS send_date, f[6] AS send_weekday, f[7]::INT AS total_recipients,
       f[8]::INT AS successful_deliveries, f[9]::INT AS soft_bounces, f[10]::INT AS hard_bounces,
       f[11]::INT AS total_bounces, f[12]::INT AS times_forwarded, f[13]::INT AS forwarded_opens,
       f[14]::INT AS unique_opens, f[15]::DOUBLE AS open_rate, f[16]::INT AS total_opens,
       f[17]::INT AS unique_clicks, f[18]::DOUBLE AS click_rate, f[19]::INT AS total_clicks,
       f[20]::INT AS email_unsubscribes, f[21]::INT AS abuse_complaints,
       f[22]::INT AS times_liked_on_facebook
FROM {_loaded_lines}
WHERE feed_name = 'email_campaigns'
