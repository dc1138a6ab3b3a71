SELECT prod_sku, last_order_date, (DATE '2026-08-15' - last_order_date)::INT AS days_since_sale,
       if(last_order_date > DATE '2026-02-15', 'Active', 'Stale') AS inventory_status
FROM {gold_product_summary}
