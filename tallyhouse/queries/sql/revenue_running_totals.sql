WITH daily AS {gold_revenue_daily},
grid AS (
    SELECT revenue_type,
           unnest(generate_series(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT revenue_type FROM daily)
),
filled AS (
    SELECT d AS transaction_date, grid.revenue_type, coalesce(total_revenue, 0) AS total_revenue
    FROM grid LEFT JOIN daily
        ON transaction_date = d AND daily.revenue_type IS NOT DISTINCT FROM grid.revenue_type
)
SELECT *,
       (sum(total_revenue) OVER (PARTITION BY revenue_type ORDER BY transaction_date
                                 RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(22, 2)
           AS trailing_28_days,
       (sum(total_revenue) OVER (PARTITION BY revenue_type, year(transaction_date)
                                 ORDER BY transaction_date))::DECIMAL(22, 2) AS year_to_date
FROM filled
