"""Data quality checks on the silver tables. Each returns all matching rows, with no limit."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import PLACEHOLDER_DATE
from tallyhouse.functions.logic import any_of
from tallyhouse.functions.text import is_blank, normalize_text_key
from tallyhouse.operators.customers import COMPLETE
from tallyhouse.operators.marketing import standardise_channel_columns
from tallyhouse.operators.revenue import HOSPITALITY, RETAIL
from tallyhouse.sources.schemas import SOCIAL_METRICS


def find_duplicate_keys(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Return duplicate keys with their row_count. Null is treated as a regular key value."""
    counts = df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col("row_count") > 1)


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(any_of(F.isnull(name) for name in columns))


def complete_customers(customers: DataFrame) -> DataFrame:
    """Return customers flagged as complete, for manual review."""
    return customers.filter(F.col("data_quality_flag") == COMPLETE)


def find_revenue_issues(revenue: DataFrame) -> DataFrame:
    """Return revenue rows missing a type or retail channel, and hospitality rows for payer review."""
    revenue_type = F.col("revenue_type")
    finding = (
        F.when(revenue_type.isNull(), "untyped_revenue")
        .when(revenue_type == HOSPITALITY, "hospitality_revenue")
        .when(
            (revenue_type == RETAIL) & F.isnull("retail_revenue_source"),
            "retail_without_source",
        )
    )
    return revenue.select(finding.alias("finding"), "*").filter(
        F.col("finding").isNotNull()
    )


def unnumbered_order_lines(lines: DataFrame) -> DataFrame:
    return find_rows_with_nulls(lines, ["order_num"])


def repeated_social_dates(social_days: DataFrame) -> DataFrame:
    return find_duplicate_keys(social_days, "channel", "metric_date")


def incomplete_social_days(social_days: DataFrame) -> DataFrame:
    return find_rows_with_nulls(social_days, SOCIAL_METRICS)


def repeated_campaign_ids(campaigns: DataFrame) -> DataFrame:
    return find_duplicate_keys(
        campaigns, normalize_text_key("unique_id").alias("unique_id")
    )


def blank_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return campaigns with a blank audience or a null or placeholder send date, flagging each."""
    send_date = F.col("send_date")
    flagged = campaigns.withColumns(
        {
            "blank_audience": is_blank("email_audience"),
            "blank_date": send_date.isNull() | (send_date == PLACEHOLDER_DATE),
        }
    )
    return flagged.filter(F.col("blank_audience") | F.col("blank_date"))


@dataclass(frozen=True)
class QualityCheck:
    """A check on one silver table, expected to return no rows unless `for_review` is set."""

    name: str
    table: str
    find: Callable[[DataFrame], DataFrame]
    for_review: bool = False

    def status(self, finding_count: int | None) -> str:
        """Return the status for a finding count. None means the check could not run."""
        if finding_count is None:
            return "error"
        if self.for_review:
            return "review"
        return "fail" if finding_count else "pass"


def _make_revenue_check(finding: str, for_review: bool = False) -> QualityCheck:
    def find_issues(revenue: DataFrame) -> DataFrame:
        return find_revenue_issues(revenue).filter(F.col("finding") == finding)

    return QualityCheck(finding, "revenue", find_issues, for_review)


def _make_social_check(
    channel: str, name: str, find_issues: Callable[[DataFrame], DataFrame]
) -> QualityCheck:
    return QualityCheck(
        f"{channel}_{name}",
        f"{channel}_data",
        lambda df: find_issues(standardise_channel_columns(df, channel)),
    )


STANDARD_CHECKS = (
    QualityCheck(
        "complete_customers", "dim_customers", complete_customers, for_review=True
    ),
    _make_revenue_check("untyped_revenue"),
    _make_revenue_check("retail_without_source"),
    _make_revenue_check("hospitality_revenue", for_review=True),
    QualityCheck("null_order_numbers", "order_details", unnumbered_order_lines),
    _make_social_check("facebook", "repeated_dates", repeated_social_dates),
    _make_social_check("facebook", "null_metrics", incomplete_social_days),
    _make_social_check("instagram", "repeated_dates", repeated_social_dates),
    _make_social_check("instagram", "null_metrics", incomplete_social_days),
    QualityCheck("repeated_campaign_ids", "email_campaigns", repeated_campaign_ids),
    QualityCheck("blank_campaigns", "email_campaigns", blank_campaigns),
)
