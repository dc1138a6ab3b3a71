SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
       count(*) - count(gap) AS incomplete_lines, count(nullif(gap, 0)) AS mismatched_lines,
       coalesce(sum(gap), 0)::DECIMAL(22, 2) AS net_gap,
       coalesce(sum(abs(gap)), 0)::DECIMAL(22, 2) AS gross_gap
FROM (SELECT *, order_total - (order_subtotal + order_taxes) AS gap FROM order_details)
GROUP BY ALL
