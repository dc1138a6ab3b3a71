-- The raw lines of each order's last delivery, and all lines without an order number.
FROM (FROM order_details UNION ALL BY NAME FROM order_exports)
QUALIFY order_num IS NULL
     OR export_no IS NOT DISTINCT FROM max(export_no) OVER (PARTITION BY order_num)
