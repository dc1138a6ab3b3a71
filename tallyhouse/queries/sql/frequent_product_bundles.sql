WITH RECURSIVE items AS {_basket_items},
baskets AS (SELECT count(DISTINCT order_num) AS n FROM items),
held AS (
    SELECT order_num, [sku] AS bundle FROM items
    UNION ALL
    SELECT order_num, list_append(held.bundle, sku) AS grown
    FROM held JOIN items USING (order_num)
    WHERE sku > held.bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, n / 1000) FROM baskets)
)
SELECT array_to_string(bundle, '|') AS skus, len(bundle)::INT AS bundle_size,
       count(*) AS order_count, order_count / (SELECT n FROM baskets) AS support
FROM held
WHERE len(bundle) > 1
GROUP BY bundle
