WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, sum(order_total) AS amount
    FROM order_details WHERE order_date IS NOT NULL GROUP BY ALL
),
paid AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start,
           sum(transaction_amount) AS amount
    FROM {silver_revenue}
    WHERE transaction_date IS NOT NULL AND retail_revenue_source = 'WD' GROUP BY ALL
)
SELECT month_start, coalesce(sold.amount, 0)::DECIMAL(22, 2) AS order_sales,
       coalesce(paid.amount, 0)::DECIMAL(22, 2) AS deposits,
       (deposits - order_sales)::DECIMAL(22, 2) AS difference,
       (sum(difference) OVER (ORDER BY month_start))::DECIMAL(22, 2) AS running_difference
FROM sold FULL JOIN paid USING (month_start)
