SELECT channel, metric_date, count(*) AS row_count
FROM {silver_social_days}
GROUP BY ALL
HAVING row_count > 1
