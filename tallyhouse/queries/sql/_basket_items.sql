-- One row per order and SKU bought in it.
SELECT DISTINCT order_num, upper(rtrim(prod_sku, ' ')) AS sku
FROM order_details
WHERE order_num IS NOT NULL AND prod_sku IS NOT NULL AND quantity > 0
