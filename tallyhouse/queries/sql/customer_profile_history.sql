WITH profiles AS (
    SELECT cust_num, order_date, order_num, upper(rtrim(cust_status, ' ')) AS cust_status,
           upper(rtrim(cust_city, ' ')) AS cust_city, upper(rtrim(cust_state, ' ')) AS cust_state,
           cust_zip
    FROM order_details
    WHERE cust_num IS NOT NULL AND order_date IS NOT NULL
),
days AS (
    SELECT DISTINCT ON (cust_num, order_date) *,
           row(cust_status, cust_city, cust_state, cust_zip) AS profile
    FROM profiles
    ORDER BY order_num DESC NULLS LAST, cust_status DESC NULLS LAST, cust_city DESC NULLS LAST,
             cust_state DESC NULLS LAST, cust_zip DESC NULLS LAST
),
changes AS (
    FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY cust_num ORDER BY order_date)
)
SELECT cust_num, (row_number() OVER by_day)::INT AS version_no, cust_status, cust_city, cust_state,
       cust_zip, order_date AS valid_from, lead(order_date) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY cust_num ORDER BY order_date)
