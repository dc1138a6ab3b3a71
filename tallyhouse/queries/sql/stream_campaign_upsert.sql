SELECT DISTINCT ON (id) id AS unique_id, total_opens, unique_opens, unique_clicks,
       successful_deliveries, send_date, email_audience, count(*) OVER (PARTITION BY id) AS reports
FROM (SELECT *, upper(rtrim(unique_id, ' ')) AS id FROM email_campaigns)
WHERE id IS NOT NULL
ORDER BY total_opens DESC NULLS LAST, unique_opens DESC NULLS LAST, unique_clicks DESC NULLS LAST,
         successful_deliveries DESC NULLS LAST, send_date DESC NULLS LAST,
         email_audience DESC NULLS LAST
