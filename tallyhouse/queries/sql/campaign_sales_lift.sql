WITH daily AS (SELECT order_date, sum(order_total) AS sales FROM order_details GROUP BY ALL),
sends AS (
    SELECT DISTINCT upper(rtrim(unique_id, ' ')) AS unique_id, send_date
    FROM {silver_email_campaigns}
    WHERE unique_id IS NOT NULL AND send_date <> DATE '1900-01-01'
)
SELECT unique_id, send_date,
       coalesce(sum(sales) FILTER (order_date <= send_date - 5), 0)::DECIMAL(22, 2) AS sales_before,
       coalesce(sum(sales) FILTER (order_date >= send_date), 0)::DECIMAL(22, 2) AS sales_after,
       if(sales_before > 0, 100 * (sales_after - sales_before) / sales_before, NULL) AS lift_pct
FROM sends LEFT JOIN daily ON order_date BETWEEN send_date - 7 AND send_date + 2
GROUP BY unique_id, send_date
