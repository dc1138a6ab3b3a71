SELECT feed_name, file_name, count(line_no) AS data_lines, count(reason) AS bad_lines,
       if(bad_lines > 10, 0, data_lines - bad_lines) AS loaded_rows,
       if(bad_lines > 10, 'failed', 'loaded') AS status
FROM (SELECT DISTINCT feed_name, file_name FROM feed_lines)
LEFT JOIN {_judged_lines} USING (feed_name, file_name)
WHERE feed_name IN ('bank_transactions', 'order_details', 'email_campaigns',
                    'facebook_data', 'instagram_data')
GROUP BY feed_name, file_name
