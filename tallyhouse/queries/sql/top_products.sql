SELECT (row_number() OVER (ORDER BY total_prod_revenue DESC, prod_sku))::INT AS sales_rank,
       prod_sku, total_prod_revenue, total_prod_quantity, avg_sales_price
FROM {gold_product_summary}
WHERE total_prod_revenue IS NOT NULL
QUALIFY sales_rank <= 10
