SELECT unique_id, email_audience, send_date,
       regexp_full_match(coalesce(email_audience, ''), ' *') AS blank_audience,
       coalesce(send_date = DATE '1900-01-01', true) AS blank_date
FROM {silver_email_campaigns}
WHERE blank_audience OR blank_date
