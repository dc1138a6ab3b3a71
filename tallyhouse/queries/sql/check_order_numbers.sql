FROM {silver_order_lines} WHERE order_num IS NULL
