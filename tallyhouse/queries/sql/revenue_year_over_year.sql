WITH trend AS {revenue_trend}
SELECT this.* EXCLUDE (transactions), prior.total_revenue AS prior_revenue,
       100 * (this.total_revenue - prior_revenue) / nullif(abs(prior_revenue), 0) AS yoy_pct
FROM trend AS this
LEFT JOIN trend AS prior
    ON prior.grain = this.grain AND prior.period_start = this.period_start - INTERVAL 1 YEAR
    AND prior.revenue_type IS NOT DISTINCT FROM this.revenue_type
    AND prior.retail_revenue_source IS NOT DISTINCT FROM this.retail_revenue_source
