FROM {silver_dim_customers} WHERE data_quality_flag = 'Complete'
