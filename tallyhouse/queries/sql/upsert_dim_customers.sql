WITH lines AS (FROM order_details UNION ALL BY NAME FROM order_exports)
FROM {_customers_of_lines}
