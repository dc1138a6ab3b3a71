WITH lines AS (FROM order_details)
FROM {_product_summary_of_lines}
