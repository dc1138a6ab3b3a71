SELECT * EXCLUDE (transactions) FROM {stream_revenue_daily}
