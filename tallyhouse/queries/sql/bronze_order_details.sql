SELECT f[1]::BIGINT AS order_num, f[2]::BIGINT AS cust_num, f[3]::DATE AS cust_birth_date,
       f[4] AS cust_first_name, f[5]::DECIMAL(12, 2) AS order_taxes,
       f[6]::DECIMAL(12, 2) AS order_subtotal, f[7] AS cust_last_name, f[8] AS cust_email,
       f[9]::DATE AS order_date, f[10] AS cust_city, f[11] AS cust_state, f[12]::INT AS cust_zip,
       f[13] AS cust_status, f[14]::DECIMAL(12, 2) AS order_total, f[15]::INT AS quantity,
       f[16]::DECIMAL(12, 2) AS prod_sales_price, f[17]::DECIMAL(12, 2) AS prod_item_discount,
       f[18]::DECIMAL(12, 2) AS prod_retail_price, f[19] AS prod_sku
FROM {_loaded_lines}
WHERE feed_name = 'order_details'
