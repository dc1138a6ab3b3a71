SELECT order_num, order_date, cust_num, prod_sku, quantity, prod_sales_price, prod_item_discount,
       order_subtotal, order_taxes, order_total, export_no
FROM {_surviving_lines}
