"""Classify bank transactions into revenue. All transformations are row-level, with no shuffles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_of, prevent_filter_pushdown
from tallyhouse.functions.text import normalize_text_key
from tallyhouse.privacy.figures import scaled_amount, with_scale_factor

CASH_INJECTION = "CashInjection"
REVENUE = "Revenue"
HOSPITALITY, EVENTS, RETAIL = REVENUE_TYPES = ("Hospitality", "Events", "Retail")
CARD_CHANNEL = "WD"


@dataclass(frozen=True)
class DescriptionMatcher:
    """Matches bank transaction descriptions by exact phrase or substring."""

    equals: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()

    def matches(self, upper_text: Column) -> Column:
        conditions = [upper_text.contains(phrase.upper()) for phrase in self.contains]
        if self.equals:
            conditions.insert(
                0, F.rtrim(upper_text).isin([phrase.upper() for phrase in self.equals])
            )
        return any_of(conditions)


@dataclass(frozen=True)
class BankRules:
    """Rules for classifying bank transactions by description.

    The first match in `revenue_types` and in `channels` takes precedence. A credit that matches a
    channel but no revenue type is classified as retail.
    """

    cash_injections: DescriptionMatcher
    revenue_types: dict[str, DescriptionMatcher]
    channels: dict[str, DescriptionMatcher]

    def wordings(self) -> list[DescriptionMatcher]:
        return [
            self.cash_injections,
            *self.revenue_types.values(),
            *self.channels.values(),
        ]


# Bank statement descriptions that identify the owners' cash injections, each line of business and
# each payment channel.
STANDARD_RULES = BankRules(
    cash_injections=DescriptionMatcher(
        equals=(
            "DEPOSIT",
            "MOBILE CHECK DEPOSIT",
            "REAL TIME PAYMENT CREDIT",
            "ELECTRONIC DEPOSIT CASHAPP",
            "ELECTRONIC DEPOSIT CASH APP",
            "ELECTRONIC DEPOSIT JPMORGAN CHASE",
            "ELECTRONIC DEPOSIT POS PROVIDER",
            "ELECTRONIC DEPOSIT VENMO",
        ),
        contains=(
            "ZELLE INSTANT PMT FROM CUSTOMER",
            "ZELLE STANDARD PMT FROM",
            "REAL TIME PAYMENT FROM CUSTOMER",
            "INTERNET BANKING TRANSFER DEPOSIT",
            "MOBILE BANKING TRANSFER DEPOSIT",
            "LOAN/LINE DEPOSIT",
            "CASH REWARDS REDEMPTION",
        ),
    ),
    revenue_types={
        HOSPITALITY: DescriptionMatcher(
            equals=("ELECTRONIC DEPOSIT AIRBNB PAYMENTS", "ELECTRONIC DEPOSIT VRBO")
        ),
        EVENTS: DescriptionMatcher(
            equals=("ELECTRONIC DEPOSIT WWW.WINERYSITE",), contains=("EVENTBRITE",)
        ),
    },
    channels={
        CARD_CHANNEL: DescriptionMatcher(contains=("ELECTRONIC DEPOSIT BANKCARD",)),
        "Square": DescriptionMatcher(contains=("ELECTRONIC DEPOSIT SQUARE INC",)),
        "Zelle": DescriptionMatcher(contains=("ZELLE INSTANT PMT",)),
    },
)


def is_credit() -> Column:
    return normalize_text_key("bank_transaction") == "CREDIT"


def label_bank_lines(bank: DataFrame, rules: BankRules = STANDARD_RULES) -> DataFrame:
    """Every bank line with its transaction_type, revenue_type and retail_revenue_source.

    Only a credit can be a cash injection, so debits count as revenue, mostly without a type.
    """
    description = F.col("_description")
    channel = F.col("_channel")
    is_cash_injection = is_credit() & rules.cash_injections.matches(description)
    revenue_type = F.coalesce(
        _first_matching_label(description, rules.revenue_types),
        F.when(is_credit() & channel.isNotNull(), RETAIL),
    )
    return (
        bank.withColumn(
            "_description", prevent_filter_pushdown(F.upper("bank_transaction_name"))
        )
        .withColumn("_channel", _first_matching_label(description, rules.channels))
        .withColumn(
            "transaction_type",
            F.when(is_cash_injection, CASH_INJECTION).otherwise(REVENUE),
        )
        .withColumn("revenue_type", revenue_type)
        .withColumn(
            "retail_revenue_source",
            F.when(F.col("revenue_type") != HOSPITALITY, channel),
        )
        .drop("_description", "_channel")
    )


def get_revenue_lines(bank: DataFrame, rules: BankRules = STANDARD_RULES) -> DataFrame:
    """Return the transactions labelled as revenue, keeping the source column names."""
    labelled = label_bank_lines(bank.filter(F.col("bank_amount").isNotNull()), rules)
    return labelled.filter(F.col("transaction_type") == REVENUE)


def revenue(bank: DataFrame, rules: BankRules = STANDARD_RULES) -> DataFrame:
    """Build the revenue table, excluding null amounts, cash injections and memos."""
    return get_revenue_lines(bank, rules).select(
        *_revenue_columns(F.col("bank_amount"))
    )


def masked_revenue(
    bank: DataFrame, salt: str, rules: BankRules = STANDARD_RULES
) -> DataFrame:
    """Build the revenue table with each amount masked by a secret scale factor from 1 to 3.

    The extra true_amount column is for validating the masking and is not in the stored table.
    """
    transactions = with_scale_factor(get_revenue_lines(bank, rules), salt, bank.columns)
    return transactions.select(
        *_revenue_columns(scaled_amount("bank_amount")),
        F.col("bank_amount").alias("true_amount")
    )


def _revenue_columns(amount: Column) -> list[Column | str]:
    return [
        F.col("bank_date").alias("transaction_date"),
        "bank_transaction",
        F.col("bank_transaction_name").alias("transaction_name"),
        amount.alias("transaction_amount"),
        "transaction_type",
        "revenue_type",
        "retail_revenue_source",
    ]


def _first_matching_label(
    upper_text: Column, matchers: dict[str, DescriptionMatcher]
) -> Column:
    labels = [
        F.when(matcher.matches(upper_text), label)
        for label, matcher in matchers.items()
    ]
    return F.coalesce(*labels, F.lit(None).cast("string"))
