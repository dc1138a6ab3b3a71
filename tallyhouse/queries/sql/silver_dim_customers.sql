WITH lines AS (SELECT *, NULL::INT AS export_no FROM order_details)
SELECT * EXCLUDE (is_new, last_export_no) FROM {_customers_of_lines}
