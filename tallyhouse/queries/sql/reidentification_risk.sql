SELECT known_details, count(*) AS customers, count(*) FILTER (alike = 1) AS unique_customers,
       count(*) FILTER (alike < 5) AS exposed_customers,
       exposed_customers / customers AS exposed_share
FROM (
    SELECT count(*) OVER (PARTITION BY cust_birth_date, cust_zip) AS "birth date, ZIP",
           count(*) OVER (PARTITION BY cust_birth_date) AS "birth date",
           count(*) OVER (PARTITION BY year(cust_birth_date), upper(rtrim(cust_city, ' ')),
                                       upper(rtrim(cust_state, ' '))) AS "birth year, city, state",
           count(*) OVER (PARTITION BY year(cust_birth_date), upper(rtrim(cust_state, ' ')))
               AS "birth year, state"
    FROM {silver_dim_customers}
) UNPIVOT (alike FOR known_details IN (COLUMNS(*)))
GROUP BY known_details
