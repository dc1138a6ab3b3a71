SELECT view_name, outcome, count(*) AS line_count, coalesce(sum(money), 0)::DECIMAL(22, 2) AS amount
FROM (
    SELECT 'vw_revenue_daily' AS view_name, bank_amount AS money,
           CASE WHEN bank_amount IS NULL THEN 'no_amount'
                WHEN is_injection THEN 'cash_injection'
                WHEN bank_date IS NULL OR bank_date < DATE '2021-01-01'
                     OR bank_date > DATE '2026-01-01' THEN 'outside_window'
                ELSE 'reported' END AS outcome
    FROM {_labelled_bank_lines}
    UNION ALL
    SELECT 'vw_prod_summary', order_total,
           CASE WHEN prod_sku IS NULL THEN 'no_sku'
                WHEN upper(rtrim(prod_sku, ' ')) IN (SELECT prod_sku FROM {silver_dim_products})
                    THEN 'reported'
                ELSE 'unpriced' END
    FROM order_details
    UNION ALL
    SELECT 'vw_cust_summary', order_total, if(cust_num IS NULL, 'no_customer', 'reported')
    FROM order_details
)
GROUP BY ALL
