"""Data quality reports for maintainers of the feeds and classification rules."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import money_sum, money_sum_or_zero
from tallyhouse.functions.text import sql_string_literal
from tallyhouse.operators.revenue import STANDARD_RULES, BankRules, is_credit

_NAME_PREFIX_PATTERN = (
    r"(?:PMT|PAYMENT|TRANSFER) +(?:FROM|TO)(?: +CUSTOMER\b)?"
    r"|(?:INCOMING|OUTGOING) +WIRE|CARD +PURCHASE"
)
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}'’.-]*"
# Matches a prefix (group 1) and all following words, whether they name a person or an account.
_COUNTERPARTY_PATTERN = (
    rf"\b((?>{_NAME_PREFIX_PATTERN}) +){_WORD_PATTERN}(?:,? +{_WORD_PATTERN})*"
)


def find_unmatched_descriptions(
    revenue: DataFrame, rules: BankRules = STANDARD_RULES
) -> DataFrame:
    """Summarize unclassified credits by description, with totals and the nearest known phrase.

    Numbers and names are masked so that descriptions differing only in those are grouped together.
    A small `edit_distance` suggests that the bank has reworded a known description.
    """
    description = F.upper(F.trim("transaction_name"))
    masked_description = F.regexp_replace(
        F.regexp_replace(description, _COUNTERPARTY_PATTERN, "$1<NAME>"), r"\d+", "#"
    )
    phrases = [
        p.upper() for rule in rules.wordings() for p in rule.equals + rule.contains
    ]
    distances = F.transform(
        F.lit(phrases),
        lambda phrase: F.struct(
            F.levenshtein("wording", phrase).alias("edit_distance"),
            phrase.alias("nearest_phrase"),
        ),
    )
    return (
        revenue.filter(F.col("revenue_type").isNull() & is_credit())
        .groupBy(masked_description.alias("wording"))
        .agg(
            F.count("*").alias("transactions"),
            money_sum("transaction_amount").alias("amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .withColumn("nearest", F.when(F.isnotnull("wording"), F.array_min(distances)))
        .select("*", "nearest.nearest_phrase", "nearest.edit_distance")
        .drop("nearest")
    )


def reconcile_order_totals(order_lines: DataFrame) -> DataFrame:
    """Count and sum mismatches between line totals and subtotal plus taxes, by month.

    Reports sum `order_total`, so `net_gap` is the net effect of these mismatches on reported sales.
    """
    discrepancy = F.col("order_total") - F.col("order_subtotal") - F.col("order_taxes")
    return order_lines.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count("*").alias("line_count"),
        F.count_if(discrepancy.isNull()).alias("incomplete_lines"),
        F.count_if(discrepancy != 0).alias("mismatched_lines"),
        money_sum_or_zero(discrepancy).alias("net_gap"),
        money_sum_or_zero(F.abs(discrepancy)).alias("gross_gap"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's row and null counts, plus blanks, padding and max length for strings.

    Each table is scanned once and only partial aggregates are shuffled.
    """

    def build_stats_sql(col_name: str, dtype: str) -> str:
        text_expr = f"`{col_name}`" if dtype == "string" else "string(NULL)"
        return f"""named_struct(
            'column_name', {sql_string_literal(col_name)},
            'row_count', count(*),
            'null_count', count(*) - count(`{col_name}`),
            'blank_count', sum(int(trim({text_expr}) = '')),
            'padded_count', sum(int(trim({text_expr}) <> {text_expr})),
            'max_length', max(length({text_expr})))"""

    def profile_table(table: str) -> DataFrame:
        stats_sql = ", ".join(
            build_stats_sql(col_name, dtype) for col_name, dtype in tables[table].dtypes
        )
        summary = tables[table].selectExpr(f"array({stats_sql}) AS columns")
        return summary.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.unionByName, map(profile_table, tables))
