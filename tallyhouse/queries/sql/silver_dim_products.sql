SELECT prod_sku, prod_retail_price FROM {stream_dim_products}
