"""Tests for bank transaction classification. All statement lines are synthetic."""

from tallyhouse.operators.revenue import (
    BankRules,
    DescriptionMatcher,
    label_bank_lines,
    revenue,
)
from tests.support import make_table_from_tuples, sort_rows, shown

LABEL_COLUMNS = "transaction_type revenue_type retail_revenue_source"
CASH_INJECTION_LABELS = ("CashInjection", None, None)
UNTYPED_REVENUE_LABELS = ("Revenue", None, None)

CLASSIFICATION_CASES = {
    ("CREDIT", "deposit"): CASH_INJECTION_LABELS,
    ("credit  ", "Electronic Deposit POS Provider  "): CASH_INJECTION_LABELS,
    ("CREDIT", "ACH LOAN/LINE DEPOSIT 7"): CASH_INJECTION_LABELS,
    (" CREDIT", "DEPOSIT"): UNTYPED_REVENUE_LABELS,
    ("CREDIT", " DEPOSIT"): UNTYPED_REVENUE_LABELS,
    ("CREDIT", "DEPOSIT CORRECTION"): UNTYPED_REVENUE_LABELS,
    ("DEBIT", "DEPOSIT"): UNTYPED_REVENUE_LABELS,
    (None, "DEPOSIT"): UNTYPED_REVENUE_LABELS,
    ("CREDIT", None): UNTYPED_REVENUE_LABELS,
    ("CREDIT", "ZELLE INSTANT PMT FROM PAT"): ("Revenue", "Retail", "Zelle"),
    ("CREDIT", "ZELLE INSTANT PMT ELECTRONIC DEPOSIT BANKCARD"): (
        "Revenue",
        "Retail",
        "WD",
    ),
    ("DEBIT", "ELECTRONIC DEPOSIT BANKCARD"): UNTYPED_REVENUE_LABELS,
    ("DEBIT", "ELECTRONIC DEPOSIT VRBO "): ("Revenue", "Hospitality", None),
    ("CREDIT", "ELECTRONIC DEPOSIT VRBO PAYOUT"): UNTYPED_REVENUE_LABELS,
    ("CREDIT", "ELECTRONIC DEPOSIT WWW-WINERYSITE"): UNTYPED_REVENUE_LABELS,
    (None, "electronic deposit square inc eventbrite"): ("Revenue", "Events", "Square"),
}


def test_labels_bank_lines(spark):
    columns = "bank_transaction bank_transaction_name"
    labelled_df = label_bank_lines(
        make_table_from_tuples(
            spark, "bank_transactions", columns, *CLASSIFICATION_CASES
        )
    )
    expected = sort_rows(line + labels for line, labels in CLASSIFICATION_CASES.items())
    assert shown(labelled_df, f"{columns} {LABEL_COLUMNS}") == expected


def test_revenue_keeps_duplicates_and_debits_but_drops_cash_injections_and_null_amounts(
    spark,
):
    bank_df = make_table_from_tuples(
        spark,
        "bank_transactions",
        "bank_transaction bank_transaction_name bank_amount",
        ("CREDIT", "ZELLE INSTANT PMT FROM CUSTOMER 1", 5),
        ("CREDIT", "EVENTBRITE", None),
        ("CREDIT", "EVENTBRITE", 0),
        ("CREDIT", "EVENTBRITE", 0),
        ("DEBIT", "FEE", -3),
    )
    revenue_df = revenue(bank_df)
    assert shown(revenue_df, "transaction_amount") == [("-3.00",), ("0.00",), ("0.00",)]
    assert "bank_memo" not in revenue_df.columns


def test_supports_custom_bank_rules(spark):
    rules = BankRules(
        cash_injections=DescriptionMatcher(contains=("Owner",)),
        revenue_types={
            "Rent": DescriptionMatcher(equals=("tenant's 100%",)),
            "Unused": DescriptionMatcher(),
        },
        channels={},
    )
    lines = [
        ("CREDIT", "from OWNER"),
        ("CREDIT", "Tenant's 100%"),
        ("CREDIT", "DEPOSIT"),
    ]
    bank_df = make_table_from_tuples(
        spark, "bank_transactions", "bank_transaction bank_transaction_name", *lines
    )
    expected = [
        CASH_INJECTION_LABELS,
        UNTYPED_REVENUE_LABELS,
        ("Revenue", "Rent", None),
    ]
    assert shown(label_bank_lines(bank_df, rules), LABEL_COLUMNS) == expected
