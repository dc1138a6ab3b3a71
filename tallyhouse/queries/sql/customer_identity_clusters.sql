WITH RECURSIVE tidy AS (
    SELECT cust_num, upper(trim(cust_email, ' ')) AS email, cust_birth_date AS born,
           upper(trim(cust_first_name, ' ')) AS given, upper(trim(cust_last_name, ' ')) AS surname
    FROM order_details
    WHERE cust_num IS NOT NULL
),
marks AS (
    FROM (SELECT cust_num, [email] AS mark FROM tidy WHERE contains(email, '@')
          UNION
          SELECT cust_num, [given, surname, born::VARCHAR] FROM tidy
          WHERE given NOT IN ('', 'GUEST') AND surname <> '' AND born IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY mark) <= 20
),
spend AS (
    SELECT cust_num, sum(order_total) AS amount
    FROM order_details WHERE cust_num IS NOT NULL GROUP BY cust_num
),
reached(cust_num, other) AS (
    SELECT cust_num, cust_num FROM spend
    UNION
    SELECT reached.cust_num, far.cust_num
    FROM reached JOIN marks AS near ON near.cust_num = other JOIN marks AS far USING (mark)
)
SELECT cust_num, min(other) AS cluster_id, count(*) AS cluster_size,
       coalesce(sum(amount) OVER (PARTITION BY cluster_id), 0)::DECIMAL(22, 2) AS cluster_spend
FROM spend JOIN reached USING (cust_num)
GROUP BY cust_num, amount
