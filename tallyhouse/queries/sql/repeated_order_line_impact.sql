SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(*) FILTER (NOT surplus) AS line_count,
       coalesce(sum(order_total) FILTER (NOT surplus), 0)::DECIMAL(22, 2) AS order_sales,
       count(*) FILTER (surplus) AS surplus_lines,
       coalesce(sum(order_total) FILTER (surplus), 0)::DECIMAL(22, 2) AS surplus_sales
FROM (
    SELECT *, false AS surplus FROM order_details
    UNION ALL
    SELECT *, true FROM (FROM order_details EXCEPT ALL SELECT DISTINCT * FROM order_details)
)
GROUP BY ALL
