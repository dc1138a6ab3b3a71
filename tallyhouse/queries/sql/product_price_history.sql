WITH sales AS (
    SELECT *, upper(rtrim(prod_sku, ' ')) AS sku
    FROM order_details
    WHERE prod_sku IS NOT NULL AND order_date IS NOT NULL
),
days AS (
    SELECT DISTINCT ON (sku, order_date) sku, order_date AS valid_from, prod_retail_price AS price
    FROM sales
    WHERE prod_retail_price > 0
    ORDER BY order_num DESC NULLS LAST, price DESC
),
versions AS (
    SELECT *, (row_number() OVER by_day)::INT AS version_no,
           lead(valid_from) OVER by_day AS valid_to
    FROM (FROM days
          QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY sku ORDER BY valid_from))
    WINDOW by_day AS (PARTITION BY sku ORDER BY valid_from)
)
SELECT versions.sku AS prod_sku, version_no, price AS retail_price, valid_from, valid_to,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(order_total), 0)::DECIMAL(22, 2) AS order_sales
FROM sales ASOF JOIN versions ON sales.sku = versions.sku AND order_date >= valid_from
GROUP BY ALL
