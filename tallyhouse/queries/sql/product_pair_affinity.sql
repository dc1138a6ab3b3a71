WITH items AS (SELECT *, count(*) OVER (PARTITION BY sku) AS orders FROM {_basket_items})
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both, a.orders AS orders_a,
       b.orders AS orders_b, orders_both / orders_a AS confidence,
       orders_both * (SELECT count(DISTINCT order_num) FROM items) / (orders_a * orders_b) AS lift
FROM items AS a JOIN items AS b ON a.order_num = b.order_num AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders
HAVING orders_both >= 2
