SELECT upper(rtrim(unique_id, ' ')) AS unique_id, count(*) AS row_count
FROM email_campaigns
GROUP BY ALL
HAVING row_count > 1
