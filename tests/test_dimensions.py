"""Tests for the customer and product dimensions and their histories. All customers are fictional."""

from tallyhouse.operators.customers import dim_customers
from tallyhouse.operators.history import (
    build_customer_profile_history,
    build_product_price_history,
)
from tallyhouse.operators.orders import dim_products
from tests.support import make_table_from_tuples, shown


def get_cleaned_values(
    spark, input_columns: str, output_column: str, *rows: tuple
) -> list:
    """Build the customer dimension from one order line per customer and return `output_column`."""
    keyed_rows = ((cust_num, *row) for cust_num, row in enumerate(rows))
    customers = dim_customers(
        make_table_from_tuples(
            spark, "order_details", f"cust_num {input_columns}", *keyed_rows
        )
    )
    return [value for _, value in shown(customers, f"cust_num {output_column}")]


def test_email_validation_checks_only_the_suffix(spark):
    valid = ["a@b.com", "A@B.COM", "no-at.org"]
    invalid = ["a@b.io", "a@b.com ", "a@b.com\n", None]
    emails = [(email,) for email in valid + invalid]
    assert (
        get_cleaned_values(spark, "cust_email", "cust_email", *emails)
        == valid + [None] * 4
    )


def test_zip_must_be_five_characters_as_a_string(spark):
    zips = [(94110,), (2134,), (941101234,), (-1234,), (-12345,)]
    assert get_cleaned_values(spark, "cust_zip", "cust_zip", *zips) == [
        94110,
        None,
        None,
        -1234,
        None,
    ]


def test_status_defaults_to_first_time_only_for_named_customers(spark):
    lines = [
        ("Ana", None),
        ("guest ", None),
        (None, None),
        (" Guest", None),
        ("Ana", ""),
    ]
    statuses = get_cleaned_values(
        spark, "cust_first_name cust_status", "cust_status", *lines
    )
    assert statuses == ["1stTimeCustomer", None, None, "1stTimeCustomer", ""]


def test_record_without_last_name_is_complete_but_has_null_full_name(spark):
    input_columns = "cust_first_name cust_last_name cust_birth_date cust_zip"
    lines = [("Ana", None, "1990-01-01", 94110), ("Ana ", "Li", "1990-01-01", 2134)]
    assert get_cleaned_values(spark, input_columns, "data_quality_flag", *lines) == [
        "Complete",
        "Incomplete",
    ]
    assert get_cleaned_values(spark, input_columns, "cust_full_name", *lines) == [
        None,
        "Ana  Li",
    ]


def test_customer_attributes_all_come_from_latest_order_line(spark):
    orders = make_table_from_tuples(
        spark,
        "order_details",
        "cust_num order_date order_num cust_email cust_city",
        (1, "2024-01-01", 9, "old@example.com", "Oldtown"),
        (1, "2024-03-01", 2, None, "Zed"),
        (1, "2024-03-01", 2, None, "abbey"),
        (1, "2024-03-01", None, "tie@example.com", "Tie"),
        (1, None, 99, "undated@example.com", "Nowhen"),
        (2, None, 3, None, None),
        (None, "2024-01-01", 4, None, None),
    )
    columns = (
        "cust_num cust_email cust_city active_since last_order_date cust_tenure_days"
    )
    assert shown(dim_customers(orders), columns) == [
        (1, None, "abbey", "2024-01-01", "2024-03-01", 60),
        (2, None, None, None, None, None),
    ]


def test_invalid_price_does_not_overwrite_earlier_valid_price(spark):
    orders = make_table_from_tuples(
        spark,
        "order_details",
        "prod_sku order_date prod_retail_price",
        ("a", "2024-01-01", 10),
        ("A ", "2024-02-01", 12),
        ("A", "2024-03-01", 0),
        ("A", None, 99),
        (" A", "2024-01-01", 1),
        ("", None, 2),
        ("FREE", "2024-01-01", -1),
        (None, "2024-01-01", 5),
    )
    assert shown(dim_products(orders)) == [("", "2.00"), (" A", "1.00"), ("A", "12.00")]


def test_reverting_to_earlier_profile_creates_new_version(spark):
    orders = make_table_from_tuples(
        spark,
        "order_details",
        "cust_num order_date order_num cust_city",
        (1, "2024-01-01", 1, None),
        (1, "2024-01-02", 2, "Ely"),
        (1, "2024-01-03", 3, "ELY "),
        (1, "2024-01-04", 4, "Rye"),
        (1, "2024-01-04", 5, None),
        (1, None, 6, "Lost"),
    )
    assert shown(
        build_customer_profile_history(orders),
        "version_no cust_city valid_from valid_to",
    ) == [
        (1, None, "2024-01-01", "2024-01-02"),
        (2, "ELY", "2024-01-02", "2024-01-04"),
        (3, None, "2024-01-04", None),
    ]


def test_unpriced_days_count_towards_effective_price_version(spark):
    prices = [None, 10, 0, 10, 12, 10]
    rows = [
        ("A", f"2024-01-0{day}", price, day)
        for day, price in enumerate(prices, start=1)
    ]
    orders = make_table_from_tuples(
        spark, "order_details", "prod_sku order_date prod_retail_price quantity", *rows
    )
    assert shown(build_product_price_history(orders)) == [
        ("A", 1, "10.00", "2024-01-02", "2024-01-05", 9, "0.00"),
        ("A", 2, "12.00", "2024-01-05", "2024-01-06", 5, "0.00"),
        ("A", 3, "10.00", "2024-01-06", None, 6, "0.00"),
    ]
