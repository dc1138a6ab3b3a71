SELECT (row_number() OVER (ORDER BY order_count DESC, cust_city, cust_state NULLS LAST))::INT
           AS city_rank, *
FROM (
    SELECT upper(rtrim(c.cust_city, ' ')) AS cust_city,
           upper(rtrim(c.cust_state, ' ')) AS cust_state,
           count(DISTINCT order_num) AS order_count, count(DISTINCT cust_num) AS customers
    FROM order_details JOIN {silver_dim_customers} AS c USING (cust_num)
    GROUP BY ALL
)
WHERE cust_city <> ''
QUALIFY city_rank <= 10
