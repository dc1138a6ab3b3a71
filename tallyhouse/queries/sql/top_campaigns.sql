SELECT metric,
       (row_number() OVER (PARTITION BY metric
                           ORDER BY metric_value DESC, successful_deliveries DESC NULLS LAST,
                                    unique_id NULLS LAST, send_date NULLS LAST))::INT
           AS campaign_rank,
       unique_id, send_date, successful_deliveries, metric_value
FROM {campaign_performance} UNPIVOT (metric_value FOR metric IN (open_rate, click_rate, ctor))
QUALIFY campaign_rank <= 10
