WITH people AS (
    SELECT cust_num, year(c.cust_birth_date)::INT AS born, born // 10 * 10 AS decade, cust_ltv_bucket,
           upper(rtrim(cust_state, ' ')) AS state, upper(rtrim(cust_city, ' ')) AS city
    FROM {silver_dim_customers} AS c JOIN {gold_customer_summary} USING (cust_num)
),
one AS (SELECT *, count(*) OVER (PARTITION BY born, state, city) AS n1 FROM people),
two AS (SELECT *, count(*) OVER (PARTITION BY decade, state, city) AS n2 FROM one WHERE n1 < 5),
three AS (SELECT *, count(*) OVER (PARTITION BY decade, state) AS n3 FROM two WHERE n2 < 5),
four AS (SELECT *, count(*) OVER (PARTITION BY decade) AS n4 FROM three WHERE n3 < 5),
five AS (SELECT *, count(*) OVER () AS n5 FROM four WHERE n4 < 5)
SELECT cust_num, 1 AS detail_level, born AS birth_year_from, born AS birth_year_to,
       state AS cust_state, city AS cust_city, n1 AS group_size, cust_ltv_bucket
FROM one WHERE n1 >= 5
UNION ALL SELECT cust_num, 2, decade, decade + 9, state, city, n2, cust_ltv_bucket FROM two WHERE n2 >= 5
UNION ALL SELECT cust_num, 3, decade, decade + 9, state, NULL, n3, cust_ltv_bucket FROM three WHERE n3 >= 5
UNION ALL SELECT cust_num, 4, decade, decade + 9, NULL, NULL, n4, cust_ltv_bucket FROM four WHERE n4 >= 5
UNION ALL SELECT cust_num, 5, NULL, NULL, NULL, NULL, n5, cust_ltv_bucket FROM five WHERE n5 >= 5
UNION ALL SELECT cust_num, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM five WHERE n5 < 5
