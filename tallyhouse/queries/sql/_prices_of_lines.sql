-- Each SKU's latest usable price in a relation `lines`, which the including file defines.
SELECT DISTINCT ON (sku) sku AS prod_sku, prod_retail_price, order_date AS price_date
FROM (SELECT *, upper(rtrim(prod_sku, ' ')) AS sku FROM lines)
WHERE sku IS NOT NULL AND prod_retail_price > 0
ORDER BY order_date DESC NULLS LAST, order_num DESC NULLS LAST, prod_retail_price DESC
