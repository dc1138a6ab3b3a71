WITH lines AS {_surviving_lines}
FROM {_product_summary_of_lines}
