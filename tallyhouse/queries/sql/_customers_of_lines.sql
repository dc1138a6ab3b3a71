-- The customer dimension over a relation `lines`, which the including file defines.
SELECT cust_num,
       coalesce(cust_status, if(upper(rtrim(cust_first_name, ' ')) <> 'GUEST',
                                '1stTimeCustomer', NULL)) AS cust_status,
       cust_first_name || ' ' || cust_last_name AS cust_full_name, cust_birth_date,
       min(order_date) OVER account AS active_since,
       if(regexp_matches(cust_email, '(?i)\.(com|net|org|edu)\z'), cust_email, NULL) AS cust_email,
       cust_city, cust_state, if(zip_fits, cust_zip, NULL) AS cust_zip,
       max(order_date) OVER account AS last_order_date,
       (last_order_date - active_since)::INT AS cust_tenure_days,
       if(coalesce(cust_first_name, cust_last_name) IS NOT NULL AND cust_birth_date IS NOT NULL
          AND zip_fits, 'Complete', 'Incomplete') AS data_quality_flag,
       bool_and(export_no IS NOT NULL) OVER account AS is_new,
       max(export_no) OVER account AS last_export_no
FROM (SELECT *, cust_zip BETWEEN 10000 AND 99999 OR cust_zip BETWEEN -9999 AND -1000 AS zip_fits
      FROM lines) AS l
WHERE cust_num IS NOT NULL
WINDOW account AS (PARTITION BY cust_num)
QUALIFY 1 = row_number() OVER (
    account ORDER BY order_date DESC NULLS LAST, order_num DESC NULLS LAST,
    export_no DESC NULLS LAST, cust_birth_date DESC NULLS LAST, cust_first_name DESC NULLS LAST,
    cust_last_name DESC NULLS LAST, l.cust_email DESC NULLS LAST, cust_city DESC NULLS LAST,
    cust_state DESC NULLS LAST, l.cust_zip DESC NULLS LAST, l.cust_status DESC NULLS LAST)
