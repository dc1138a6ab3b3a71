WITH lines AS (SELECT * REPLACE (NULL::INT AS export_no) FROM {_surviving_lines}),
loads AS (
    SELECT 1 AS load_no, cust_num, upper(rtrim(prod_sku, ' ')) AS prod_sku FROM order_details
    UNION ALL SELECT 2, cust_num, upper(rtrim(prod_sku, ' ')) FROM lines
),
customer_keys AS (
    SELECT cust_num, row_number() OVER (ORDER BY min(load_no), cust_num) AS customer_no
    FROM loads WHERE cust_num IS NOT NULL GROUP BY cust_num
),
product_keys AS (
    SELECT prod_sku, row_number() OVER (ORDER BY min(load_no), prod_sku) AS product_no
    FROM loads WHERE prod_sku IS NOT NULL GROUP BY prod_sku
)
SELECT order_num, order_date, coalesce(customer_no, 0) AS customer_key,
       coalesce(product_no, 0) AS product_key, quantity, order_total, cust_num,
       customers.cust_status, prod_sku, prices.prod_retail_price
FROM (SELECT * REPLACE (upper(rtrim(prod_sku, ' ')) AS prod_sku) FROM lines)
LEFT JOIN customer_keys USING (cust_num)
LEFT JOIN product_keys USING (prod_sku)
LEFT JOIN {_customers_of_lines} AS customers USING (cust_num)
LEFT JOIN {_prices_of_lines} AS prices USING (prod_sku)
