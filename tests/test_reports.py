"""Tests for report edge cases that the sample tables don't cover."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange
from tallyhouse.operators.customers import dim_customers
from tallyhouse.operators.marketing import email_campaigns
from tallyhouse.operators.marts import customer_summary, product_summary, revenue_daily
from tallyhouse.operators.orders import dim_products
from tallyhouse.operators.ranking import with_preceding_count
from tallyhouse.reports import (
    customers,
    data_health,
    lifecycle,
    marketing,
    products,
    revenue,
)
from tallyhouse.session import configured
from tallyhouse.sources.schemas import CLEANED_SCHEMAS
from tests.support import make_table_from_tuples, shown


def takings(spark, *rows):
    return make_table_from_tuples(
        spark, CLEANED_SCHEMAS["revenue"], "transaction_date transaction_amount", *rows
    )


def test_year_over_year_is_null_when_prior_year_is_missing(spark):
    amounts = {2020: -50, 2021: 0, 2022: 10, 2024: 20}
    revenue_df = takings(
        spark, *((f"{year}-03-05", amount) for year, amount in amounts.items())
    )
    yoy_df = revenue.year_over_year(revenue.revenue_trend(revenue_df, ["month"]))
    assert shown(yoy_df, "period_start prior_revenue yoy_pct") == [
        ("2020-03-01", None, None),
        ("2021-03-01", "-50.00", 100.0),
        ("2022-03-01", "0.00", None),
        ("2024-03-01", None, None),
    ]


def test_running_totals_fill_gaps_and_reset_each_year(spark):
    window = DateRange(date(2023, 12, 30), date(2024, 1, 3))
    daily_df = revenue_daily(
        takings(spark, ("2023-12-31", 5), ("2024-01-02", 1)), window
    )
    assert shown(
        revenue.running_totals(daily_df, window, trailing_days=3).drop("revenue_type")
    ) == [
        ("2023-12-30", "0.00", "0.00", "0.00"),
        ("2023-12-31", "5.00", "5.00", "5.00"),
        ("2024-01-01", "0.00", "5.00", "0.00"),
        ("2024-01-02", "1.00", "6.00", "1.00"),
        ("2024-01-03", "0.00", "1.00", "1.00"),
    ]


def test_age_increments_on_birthday(spark):
    birth_dates = ["2001-08-16", "2001-08-15", "2026-08-15", "2026-08-16"]
    birth_dates += ["1900-01-01", "1900-01-02", None]
    orders = make_table_from_tuples(
        spark, "order_details", "cust_num cust_birth_date", *enumerate(birth_dates)
    )
    summary = customer_summary(dim_customers(orders), orders, dim_products(orders))
    bands = customers.spend_by_age(summary, date(2026, 8, 15))
    expected = [("25-34", 1), ("65+", 1), ("Under 25", 2), ("Unknown", 3)]
    assert shown(bands, "age_band customers") == expected


def test_top_cities_counts_distinct_orders_by_current_customer_city(spark):
    orders = make_table_from_tuples(
        spark,
        "order_details",
        "cust_num order_num cust_city cust_state",
        (1, 1, "Rye", "XA"),
        (1, 2, "ely ", "XA"),
        (2, 2, "ELY", "xa"),
        (3, None, "Ely", None),
        (4, 4, "  ", "XA"),
    )
    top_cities_df = customers.top_cities(dim_customers(orders), orders)
    assert shown(top_cities_df) == [(1, "ELY", "XA", 2, 2), (2, "ELY", None, 0, 1)]


def test_status_migration_tracks_churn_and_reactivation(spark):
    lines = [(1, "2023-01-31"), (1, "2024-03-01")]
    orders = make_table_from_tuples(
        spark, "order_details", "cust_num order_date", *lines
    )
    transitions = shown(
        lifecycle.status_migration(orders, date(2023, 1, 1), date(2024, 4, 1))
    )
    assert len(transitions) == 15
    assert [row[:3] for row in transitions if row[1] != row[2]] == [
        ("2023-02-01", "New", "Active"),
        ("2023-05-01", "Active", "At Risk"),
        ("2024-02-01", "At Risk", "Dormant"),
        ("2024-04-01", "Dormant", "Active"),
    ]


def test_tied_values_get_equal_rfm_scores(spark):
    spends = [-5, None, 0, 0, 0, 7, 7, 8, 9, 10]
    lines = [(cust_num, "2024-01-01", spend) for cust_num, spend in enumerate(spends)]
    orders = make_table_from_tuples(
        spark, "order_details", "cust_num order_date order_total", *lines, (99, None, 1)
    )
    scores = shown(lifecycle.rfm_scores(orders), "cust_num recency_score spend_score")
    assert [row[1:] for row in scores] == [
        (1, score) for score in (1, 1, 1, 1, 1, 3, 3, 4, 5, 5)
    ]


def test_product_is_stale_after_six_months(spark):
    order_date_by_sku = {
        "A": "2026-02-16",
        "B": "2026-02-15",
        "C": None,
        "D": "2026-08-20",
    }
    lines = [(sku, order_date, 1) for sku, order_date in order_date_by_sku.items()]
    orders = make_table_from_tuples(
        spark, "order_details", "prod_sku order_date prod_retail_price", *lines
    )
    summary = product_summary(orders, dim_products(orders))
    status = products.inventory_status(summary, datetime(2026, 8, 15, 12))
    assert shown(status.drop("last_order_date")) == [
        ("A", 180, "Active"),
        ("B", 181, "Stale"),
        ("C", None, "Stale"),
        ("D", -5, "Active"),
    ]


def test_sales_lift_compares_same_three_weekdays(spark):
    lines = [(f"2024-01-{day:02d}", 2**day) for day in range(1, 14)]
    orders = make_table_from_tuples(
        spark, "order_details", "order_date order_total", *lines
    )
    sends = [
        ("a", "2024-01-09 23:59:59.9"),
        ("A ", "2024-01-09"),
        ("B", "1900-01-01 10:00"),
    ]
    campaigns = email_campaigns(
        make_table_from_tuples(spark, "email_campaigns", "unique_id send_date", *sends)
    )
    lift = marketing.campaign_sales_lift(campaigns, orders)
    assert shown(lift) == [("A", "2024-01-09", "28.00", "3584.00", 12700.0)]


def test_unmatched_descriptions_report_nearest_rule(spark):
    # Synthetic descriptions.
    descriptions = [
        "electronic  deposit square inc 12",
        "ELECTRONIC  DEPOSIT SQUARE INC 345 ",
    ]
    lines = [("CREDIT", description, 1) for description in descriptions] + [
        ("DEBIT", "FEE", 1)
    ]
    columns = "bank_transaction transaction_name transaction_amount"
    unmatched_df = data_health.find_unmatched_descriptions(
        make_table_from_tuples(spark, CLEANED_SCHEMAS["revenue"], columns, *lines)
    )
    assert shown(unmatched_df, "wording transactions nearest_phrase edit_distance") == [
        ("ELECTRONIC  DEPOSIT SQUARE INC #", 2, "ELECTRONIC DEPOSIT SQUARE INC", 3)
    ]


def test_preceding_count_spans_range_partitions(spark):
    df = spark.range(500).withColumn("weight", F.col("id") % 3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_preceding_count(df, [F.desc("id")], "before", weight="weight")
    expected = [
        (n, sum(preceding_id % 3 for preceding_id in range(n + 1, 500)))
        for n in range(500)
    ]
    assert shown(result_df, "id before") == expected
