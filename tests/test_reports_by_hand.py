"""Tests that compare reports on a small synthetic dataset with manually calculated results."""

from datetime import date

import pyarrow.parquet as parquet
import pytest

from tallyhouse.queries.listing import discover_queries
from tests.support import make_table_from_tuples, shown

CARD = "ELECTRONIC DEPOSIT BANKCARD 1"
ANN = (1, "Club", "1980-05-01", "Ely")
BO = (2, "CLUB ", "1980-06-01", "ely ")
CY = (3, "", "1980-06-01", "Rye")
DI = (4, None, None, None)
ED = (5, None, None, None)
NULL_CUSTOMER = (None,) * 4

TABLES = {
    "order_details": (
        "cust_num cust_status cust_birth_date cust_city order_num order_date "
        "prod_sku prod_retail_price order_subtotal order_taxes order_total",
        (*ANN, 10, "2024-08-16", "red", 5, 240, 10, 250),
        (*ANN, 10, "2024-08-16", "red", 5, 240, 10, 250),
        (*ANN, 11, "2025-08-16", "RED ", 0, 500, 1, 500),
        (*BO, 20, "2024-08-16", "red", None, 490, 7, "499.50"),
        (*BO, 21, "2025-08-15", "free", 0, None, None, None),
        (*CY, None, "2026-05-16", None, 5, 1, 0, 1),
        (*DI, 40, None, "red", 5, None, None, None),
        (*ED, 50, "2024-05-15", "red", 5, 600, 0, 600),
        (*ED, 50, "2026-05-15", "red", 5, -100, 0, -100),
        (*NULL_CUSTOMER, 60, "2024-08-16", "red", 5, 7, 0, 7),
    ),
    "bank_transactions": (
        "bank_date bank_transaction bank_transaction_name bank_amount",
        ("2024-08-16", "CREDIT", CARD, 1000),
        ("2024-12-31", "CREDIT", CARD, 30),
        ("2024-12-31", "DEBIT", "FEE", -5),
        ("2026-01-02", "CREDIT", "ELECTRONIC DEPOSIT SQUARE INC", 8),
        (None, "CREDIT", "EVENTBRITE", 2),
        ("2024-08-16", "CREDIT", "DEPOSIT", 900),
        ("2024-08-16", "CREDIT", "DEPOSIT", None),
    ),
    "special_events_calendar": (
        "event_start_date event_end_date special_event_name",
        ("12/30/2024", "1/1/2025", "Gala"),
    ),
    "facebook_data": (
        "facebook_date facebook_link_clicks facebook_reach",
        ("2024-08-16", 1, 10),
        ("2024-08-16", 2, 20),
        ("2024-09-30", 3, 0),
        (None, 9, 9),
    ),
    "instagram_data": ("instagram_date instagram_reach", ("2024-08-16", 5)),
    "email_campaigns": (
        "unique_id email_audience send_date total_recipients successful_deliveries "
        "total_bounces unique_opens unique_clicks",
        ("b", "All", "2024-08-16 23:59:59", 100, 80, 20, 40, 10),
        ("a", "ALL ", "2024-08-16 00:00:00", 100, 80, None, 40, 20),
        ("c", " ", "2024-08-31 12:00:00", 0, 0, 0, 0, 0),
        ("d", "All", "1900-01-01 08:00:00", 100, 200, 0, 100, None),
    ),
}

EXPECTED = {
    "special_event_revenue": [
        ("Gala", 2024, 2, 2, "25.00", 12.5),
        ("Gala", 2025, 1, 0, "0.00", 0),
    ],
    "lifetime_revenue_totals": [
        ("all", None, None, 5, "1035.00", "2024-08-16", "2026-01-02"),
        ("channel", None, None, 1, "-5.00", "2024-12-31", "2024-12-31"),
        ("channel", "Events", None, 1, "2.00", None, None),
        ("channel", "Retail", "Square", 1, "8.00", "2026-01-02", "2026-01-02"),
        ("channel", "Retail", "WD", 2, "1030.00", "2024-08-16", "2024-12-31"),
        ("type", None, None, 1, "-5.00", "2024-12-31", "2024-12-31"),
        ("type", "Events", None, 1, "2.00", None, None),
        ("type", "Retail", None, 3, "1038.00", "2024-08-16", "2026-01-02"),
    ],
    "spend_by_segment": [
        ("engagement", "Active", 1, 0, "1.00", 1),
        ("engagement", "At Risk", 2, 3, "1500.00", 750),
        ("engagement", "Dormant", 2, 3, "499.50", 249.75),
        ("loyalty", None, 2, 2, "500.00", 250),
        ("loyalty", "", 1, 0, "1.00", 1),
        ("loyalty", "CLUB", 2, 4, "1499.50", 749.75),
        ("ltv", "High Value", 1, 2, "1000.00", 1000),
        ("ltv", "Low Value", 1, 0, "1.00", 1),
        ("ltv", "Mid Value", 1, 1, "500.00", 500),
        ("ltv", "No Spend", 2, 3, "499.50", 249.75),
    ],
    "spend_by_tenure_band": [
        ("0", 1, 0, "1.00", 1),
        ("1-364", 1, 2, "499.50", 499.5),
        ("365-729", 1, 2, "1000.00", 1000),
        ("730+", 1, 1, "500.00", 500),
        ("Unknown", 1, 1, "0.00", 0),
    ],
    "customer_retention_flags": [
        (1, 2, "2025-08-16", True, True),
        (2, 2, "2025-08-15", True, False),
        (3, 0, "2026-05-16", False, False),
        (4, 1, None, False, False),
        (5, 1, "2026-05-15", False, False),
    ],
    "cohort_retention": [
        ("2024-05-01", 0, 1, 1, 1, "600.00"),
        ("2024-05-01", 24, 1, 1, 1, "-100.00"),
        ("2024-08-01", 0, 2, 2, 1, "999.50"),
        ("2024-08-01", 12, 2, 2, 1, "500.00"),
        ("2026-05-01", 0, 1, 1, 1, "1.00"),
    ],
    "social_engagement_trend": [
        ("facebook", "month", "2024-08-01", 1, None, None, 3, 30, None, 0.1),
        ("facebook", "month", "2024-09-01", 1, None, None, 3, 0, None, None),
        ("facebook", "quarter", "2024-07-01", 2, None, None, 6, 30, None, 0.2),
        ("instagram", "month", "2024-08-01", 1, 0, None, None, 5, None, None),
        ("instagram", "quarter", "2024-07-01", 1, 0, None, None, 5, None, None),
    ],
    "campaign_performance": [
        ("a", "ALL ", "2024-08-16", 80, 0.8, None, 0.5, 0.25, 0.5),
        ("b", "All", "2024-08-16", 80, 0.8, 0.2, 0.5, 0.125, 0.25),
        ("c", " ", "2024-08-31", 0, None, None, None, None, None),
        ("d", "All", "1900-01-01", 200, 2, 0, 0.5, None, None),
    ],
    "audience_trend": [
        (None, "2024-08-01", 1, 0, 0, None, None, None, None, None, None),
        ("ALL", "2024-08-01", 2, 200, 160, None, 0.8, 0.1, 0.5, 0.1875, 0.375),
    ],
    "top_campaigns": [
        ("click_rate", 1, "a", "2024-08-16", 80, 0.25),
        ("click_rate", 2, "b", "2024-08-16", 80, 0.125),
        ("ctor", 1, "a", "2024-08-16", 80, 0.5),
        ("ctor", 2, "b", "2024-08-16", 80, 0.25),
        ("open_rate", 1, "d", "1900-01-01", 200, 0.5),
        ("open_rate", 2, "a", "2024-08-16", 80, 0.5),
        ("open_rate", 3, "b", "2024-08-16", 80, 0.5),
    ],
    "card_deposit_reconciliation": [
        ("2024-05-01", "600.00", "0.00", "-600.00", "-600.00"),
        ("2024-08-01", "1006.50", "1000.00", "-6.50", "-606.50"),
        ("2024-12-01", "0.00", "30.00", "30.00", "-576.50"),
        ("2025-08-01", "500.00", "0.00", "-500.00", "-1076.50"),
        ("2026-05-01", "-99.00", "0.00", "99.00", "-977.50"),
    ],
    "reconcile_gold_totals": [
        ("vw_cust_summary", "no_customer", 1, "7.00"),
        ("vw_cust_summary", "reported", 9, "2000.50"),
        ("vw_prod_summary", "no_sku", 1, "1.00"),
        ("vw_prod_summary", "reported", 8, "2006.50"),
        ("vw_prod_summary", "unpriced", 1, "0.00"),
        ("vw_revenue_daily", "cash_injection", 1, "900.00"),
        ("vw_revenue_daily", "no_amount", 1, "0.00"),
        ("vw_revenue_daily", "outside_window", 2, "10.00"),
        ("vw_revenue_daily", "reported", 3, "1025.00"),
    ],
    "repeated_order_line_impact": [
        (None, 1, "0.00", 0, "0.00"),
        ("2024-05-01", 1, "600.00", 0, "0.00"),
        ("2024-08-01", 4, "1006.50", 1, "250.00"),
        ("2025-08-01", 2, "500.00", 0, "0.00"),
        ("2026-05-01", 2, "-99.00", 0, "0.00"),
    ],
    "check_order_arithmetic": [
        (None, 1, 1, 0, "0.00", "0.00"),
        ("2024-05-01", 1, 0, 0, "0.00", "0.00"),
        ("2024-08-01", 4, 0, 1, "2.50", "2.50"),
        ("2025-08-01", 2, 1, 1, "-1.00", "1.00"),
        ("2026-05-01", 2, 0, 0, "0.00", "0.00"),
    ],
    "reidentification_risk": [
        ("birth date", 5, 1, 5, 1),
        ("birth date, ZIP", 5, 1, 5, 1),
        ("birth year, city, state", 5, 1, 5, 1),
        ("birth year, state", 5, 0, 5, 1),
    ],
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, (columns, *rows) in TABLES.items():
        parquet.write_table(
            make_table_from_tuples(spark, name, columns, *rows).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return lambda name: discover_queries()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(query, name):
    assert shown(query(name)) == EXPECTED[name]


def test_revenue_by_day_kind(query):
    rows = shown(query("revenue_by_day_kind"))
    assert sum(row[4] for row in rows) == 1827
    # The five summers contain 328 weekdays, four of which are the Fourth of July.
    assert [row for row in rows if row[3] or row[6]] == [
        ("Summer", "No", False, False, 324, "1000.00", 1000 / 324),
        ("Winter", "No", False, True, 2, "25.00", 12.5),
        ("Winter", "No", True, True, 1, "0.00", 0),
    ]


def test_daily_business_overview(query):
    rows = shown(query("daily_business_overview"))
    no_activity = (None, "0.00", 0, 0, "0.00", 0, 0, 0)
    assert len(rows) == (date(2027, 1, 1) - date(2018, 1, 1)).days
    assert [
        row
        for row in rows
        if row[1:] != no_activity and "2024-06" < row[0] < "2025-08-16"
    ] == [
        ("2024-08-16", None, "1000.00", 3, 2, "1006.50", 35, 2, 200),
        ("2024-08-31", None, "0.00", 0, 0, "0.00", 0, 1, 0),
        ("2024-12-30", "Gala", *no_activity[1:]),
        ("2024-12-31", "Gala", "25.00", *no_activity[2:]),
        ("2025-01-01", "Gala", *no_activity[1:]),
        ("2025-08-15", None, "0.00", 1, 1, "0.00", 0, 0, 0),
    ]


def test_raw_column_profile(query):
    profile = {row[1]: row[2:] for row in shown(query("raw_column_profile"))}
    assert len(profile) == 5 + 19 + 22 + 6 + 6
    assert profile["cust_status"] == (10, 4, 1, 2, 5)
    assert profile["email_audience"] == (4, 0, 1, 2, 4)
    assert profile["bank_amount"] == (7, 1, None, None, None)
