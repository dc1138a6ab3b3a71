-- The product summary over a relation `lines`, which the including file defines.
-- Means are taken in whole ten-millionths, since DuckDB would average decimals as doubles.
SELECT p.prod_sku, p.prod_retail_price AS retail_price,
       ((sum(order_subtotal) * 10000000)::HUGEINT // count(order_subtotal)
        * 0.0000001)::DECIMAL(16, 6) AS avg_sales_price,
       sum(quantity)::BIGINT AS total_prod_quantity,
       count(DISTINCT order_num) AS orders_with_product,
       sum(order_total)::DECIMAL(22, 2) AS total_prod_revenue,
       sum(prod_item_discount)::DECIMAL(22, 2) AS total_prod_discount,
       ((sum(prod_item_discount) * 10000000)::HUGEINT // count(prod_item_discount)
        * 0.0000001)::DECIMAL(16, 6) AS avg_prod_discount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM lines JOIN {_prices_of_lines} AS p ON p.prod_sku = upper(rtrim(lines.prod_sku, ' '))
GROUP BY ALL
