WITH statuses AS (
    SELECT range::DATE AS snapshot_date, cust_num,
           CASE WHEN max(order_date) >= range - INTERVAL 3 MONTHS THEN 'Active'
                WHEN max(order_date) >= range - INTERVAL 12 MONTHS THEN 'At Risk'
                ELSE 'Dormant' END AS status
    FROM range(DATE '2020-12-01', DATE '2026-09-01', INTERVAL 1 MONTH)
    JOIN order_details ON order_date < range
    WHERE cust_num IS NOT NULL
    GROUP BY range, cust_num
)
SELECT snapshot_date, previous_status, status, count(*) AS customers
FROM (SELECT *, lag(status, 1, 'New') OVER (PARTITION BY cust_num ORDER BY snapshot_date)
                    AS previous_status FROM statuses)
WHERE snapshot_date >= DATE '2021-01-01'
GROUP BY ALL
