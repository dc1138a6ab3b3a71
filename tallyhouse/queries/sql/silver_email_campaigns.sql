SELECT unique_id, email_audience, raw.send_date::DATE AS send_date,
       strftime(raw.send_date + INTERVAL 500 MILLISECONDS, '%H:%M:%S') AS send_time,
       * EXCLUDE (unique_id, email_title, email_subject, email_audience, send_date)
FROM email_campaigns AS raw
