"""Tests that sketch estimates stay within their stated error bounds of the exact counts."""

from tallyhouse.queries.customers import (
    approx_active_customers,
    approx_order_value_percentiles,
)
from tallyhouse.queries.products import approx_best_sellers
from tallyhouse.reports.estimates import (
    active_customers,
    estimate_best_sellers,
    estimate_order_value_percentiles,
)
from tests.support import connect_duckdb, make_table_from_tuples, shown


def test_active_customers(spark, medium):
    exact_counts = connect_duckdb(medium).execute("""
        WITH dated AS (SELECT cust_num, date_trunc('month', order_date)::DATE AS m
                       FROM order_details WHERE cust_num IS NOT NULL AND order_date IS NOT NULL)
        SELECT month, count(*) FILTER (m = month), count(DISTINCT cust_num) FILTER (m = month),
               count(DISTINCT cust_num) FILTER (m > month - INTERVAL 3 MONTHS),
               count(DISTINCT cust_num)
        FROM (SELECT DISTINCT m AS month FROM dated)
        JOIN dated ON m <= month AND m > month - INTERVAL 12 MONTHS
        GROUP BY month ORDER BY month""")
    approx_rows = sorted(approx_active_customers(spark, medium).collect())
    for approx_row, exact_row in zip(approx_rows, exact_counts.fetchall(), strict=True):
        assert approx_row[:2] == exact_row[:2]
        for estimate, exact_count in zip(approx_row[2:], exact_row[2:], strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_rolling_windows_account_for_empty_months(spark):
    rows = [(1, "2023-01-31"), (2, "2023-04-01"), (2, "2024-01-01")]
    rows += [(None, "2025-01-01"), (3, None)]
    assert shown(
        active_customers(
            make_table_from_tuples(spark, "order_details", "cust_num order_date", *rows)
        )
    ) == [
        ("2023-01-01", 1, 1, 1, 1),
        ("2023-04-01", 1, 1, 1, 2),
        ("2024-01-01", 1, 1, 1, 1),
    ]


def test_order_value_percentiles(spark, medium):
    query = """
        SELECT date_trunc('month', day)::DATE, list(value)
        FROM (SELECT min(order_date) AS day, sum(order_total) AS value FROM order_details
              WHERE order_num IS NOT NULL GROUP BY order_num)
        WHERE day IS NOT NULL AND value IS NOT NULL GROUP BY 1"""
    values_by_month = dict(connect_duckdb(medium).execute(query).fetchall())
    for month, count, *estimates in approx_order_value_percentiles(
        spark, medium
    ).collect():
        values = values_by_month.pop(month)
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )
    assert not values_by_month


def test_order_value_is_attributed_to_month_of_earliest_line(spark):
    single_line = [(order_num, "2024-01-15", order_num) for order_num in range(1, 9)]
    multi_month = [(20, "2024-01-31", 50), (20, "2024-02-01", 25), (20, None, 25)]
    edge_cases = [
        (21, "2024-01-01", -5),
        (22, None, 1),
        (23, "2024-03-01", None),
        (None, "2024-03-01", 1),
    ]
    lines = make_table_from_tuples(
        spark,
        "order_details",
        "order_num order_date order_total",
        *single_line,
        *multi_month,
        *edge_cases,
    )
    assert shown(estimate_order_value_percentiles(lines)) == [
        ("2024-01-01", 10, "4.00", "8.00", "100.00")
    ]


def test_best_sellers(spark, medium):
    exact_counts = connect_duckdb(medium).execute("""
        SELECT y, sku, sum(count(*)) OVER (PARTITION BY y), count(*)
        FROM (SELECT year(order_date) AS y, upper(rtrim(prod_sku, ' ')) AS sku FROM order_details)
        WHERE y IS NOT NULL AND sku IS NOT NULL GROUP BY y, sku""")
    estimates = {
        row[:2]: row[2:] for row in approx_best_sellers(spark, medium).collect()
    }
    for year, sku, total, exact_count in exact_counts.fetchall():
        if (year, sku) in estimates:
            year_lines, estimate = estimates.pop((year, sku))
            assert year_lines == total and exact_count >= 0.008 * total
            assert abs(estimate - exact_count) <= 0.002 * total
        else:
            assert exact_count < 0.01 * total
    assert not estimates


def test_best_sellers_when_sku_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = "CASE WHEN id % 1000 < 10 THEN 'IN' WHEN id % 1000 < 17 THEN 'OUT' ELSE string(id) END"
    lines = spark.range(400_000).selectExpr(
        f"{sku_expr} AS prod_sku", "DATE '2024-06-01' AS order_date"
    )
    [(year, top_sku, total, estimate)] = estimate_best_sellers(lines).collect()
    assert (year, top_sku, total) == (2024, "IN", 400_000)
    assert abs(estimate - 4000) <= 400
