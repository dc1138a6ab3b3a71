SELECT segment_by, segment, count(*) AS customers, sum(cust_total_orders)::BIGINT AS total_orders,
       coalesce(sum(cust_total_spend), 0)::DECIMAL(22, 2) AS total_spend,
       total_spend / customers AS spend_per_customer
FROM (
    SELECT *, unnest(['ltv', 'engagement', 'loyalty']) AS segment_by,
           unnest([cust_ltv_bucket, cust_engagement_status, upper(rtrim(cust_status, ' '))])
               AS segment
    FROM {gold_customer_summary}
)
GROUP BY segment_by, segment
