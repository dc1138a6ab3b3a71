from datetime import date, datetime
from decimal import Decimal

from tallyhouse.operators import marts
from tallyhouse.operators.customers import dim_customers
from tallyhouse.operators.marketing import instagram_days
from tallyhouse.operators.orders import dim_products
from tallyhouse.sources.schemas import CLEANED_SCHEMAS
from tests.support import make_table_from_tuples, shown

AS_OF_NOON = datetime(2026, 8, 15, 12)


def get_summary_values(
    spark, input_column: str, output_column: str, values: list, **options
) -> list:
    """Return one customer summary column, creating a customer with one order line per value."""
    orders = make_table_from_tuples(
        spark, "order_details", f"cust_num {input_column}", *enumerate(values)
    )
    summary = marts.customer_summary(
        dim_customers(orders), orders, dim_products(orders), **options
    )
    return [value for _, value in shown(summary, f"cust_num {output_column}")]


def test_revenue_date_range_is_inclusive(spark):
    days = ["2020-12-31", "2021-01-01", "2021-01-01", "2026-01-01", "2026-01-02", None]
    columns = "transaction_date transaction_amount"
    revenue = make_table_from_tuples(
        spark, CLEANED_SCHEMAS["revenue"], columns, *((day, 1) for day in days)
    )
    expected = [("2021-01-01", None, "2.00"), ("2026-01-01", None, "1.00")]
    assert shown(marts.revenue_daily(revenue)) == expected


def test_social_fact_left_joins_instagram_onto_facebook_dates(spark):
    facebook = [
        ("2024-01-02", 2**31 - 1),
        ("2024-01-02", 5),
        ("2024-01-01", 7),
        (None, 9),
    ]
    instagram = [("2024-01-02", 1), ("2024-01-02", None), ("2024-01-03", 4), (None, 4)]
    facebook = make_table_from_tuples(
        spark, "facebook_data", "facebook_date facebook_follows", *facebook
    )
    instagram = make_table_from_tuples(
        spark, "instagram_data", "instagram_date instagram_follows", *instagram
    )
    fact = marts.social_fact(facebook, instagram_days(instagram))
    assert shown(fact, "unique_id dates total_follows") == [
        (1, None, None),
        (2, "2024-01-01", None),
        (3, "2024-01-02", 5),
        (4, "2024-01-02", 6),
        (5, "2024-01-02", 2**31 - 1),
        (6, "2024-01-02", 2**31),
    ]


def test_default_value_bands_have_gaps_that_custom_bands_can_close(spark):
    order_totals = [None, "0.50", 1, 499, "499.50", 500, 999, "999.50", 1000]
    buckets = get_summary_values(spark, "order_total", "cust_ltv_bucket", order_totals)
    assert [
        bucket.split()[0] for bucket in buckets
    ] == "No No Low Low No Mid Mid No High".split()

    contiguous_bands = [
        marts.ValueBand("Patron's {Club}", 500),
        marts.ValueBand("Visitor", Decimal("0.01")),
    ]
    buckets = get_summary_values(
        spark, "order_total", "cust_ltv_bucket", ["499.50", 500], bands=contiguous_bands
    )
    assert buckets == ["Visitor", "Patron's {Club}"]


def test_engagement_status_depends_on_as_of_time_of_day(spark):
    def get_statuses(order_dates: list, as_of: datetime | None) -> list:
        return get_summary_values(
            spark, "order_date", "cust_engagement_status", order_dates, as_of=as_of
        )

    order_dates = ["2026-05-16", "2026-05-15", "2025-08-16", "2025-08-15", None]
    assert get_statuses(order_dates, AS_OF_NOON) == [
        "Active",
        "At Risk",
        "At Risk",
        "Dormant",
        "Dormant",
    ]
    assert get_statuses(["2026-05-15"], AS_OF_NOON.replace(hour=0)) == ["Active"]
    assert get_statuses([date.today(), "2001-01-01"], None) == ["Active", "Dormant"]


def test_averages_are_computed_per_order_line(spark):
    columns = "cust_num order_num prod_sku prod_retail_price order_subtotal order_total"
    lines = [
        (1, 7, "a", 5, 10, 10),
        (1, 7, "A ", None, 30, 30),
        (1, None, "A", 0, "0.01", None),
    ]
    orders = make_table_from_tuples(
        spark, "order_details", columns, *lines, (2, 8, "UNPRICED", 0, 1, None)
    )

    customer_columns = (
        "cust_num cust_total_orders cust_total_spend cust_avg_spend_per_order"
    )
    expected = [(1, 1, "40.00", "20.000000"), (2, 1, None, None)]
    assert shown(marts.customer_totals(orders), customer_columns) == expected
    products = marts.product_summary(orders, dim_products(orders))
    product_columns = "prod_sku retail_price avg_sales_price orders_with_product"
    assert shown(products, product_columns) == [("A", "5.00", "13.336667", 1)]


def test_favourite_products_groups_unknown_skus_and_ranks_them_last_in_ties(spark):
    skus_by_customer = {
        1: ["x", "y", "A"],
        2: [None, "b"],
        3: ["B", "a"],
        4: ["A", "B", "b "],
        5: [None],
    }
    lines = [
        (customer, sku) for customer, skus in skus_by_customer.items() for sku in skus
    ]
    products = make_table_from_tuples(
        spark, CLEANED_SCHEMAS["dim_products"], "prod_sku", ("A",), ("B",)
    )
    orders = make_table_from_tuples(spark, "order_details", "cust_num prod_sku", *lines)
    expected = [(1, None), (2, "B"), (3, "A"), (4, "B"), (5, None)]
    assert shown(marts.favourite_products(orders, products)) == expected
