"""Mask lines of business with neutral labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.revenue import EVENTS, HOSPITALITY, RETAIL

NEUTRAL_TYPES = {HOSPITALITY: "Type A", EVENTS: "Type B", RETAIL: "Type C"}


def relabel(col_name: str, mapping: Mapping[str, str]) -> Column:
    """Map a column's labels one-to-one. Nulls are preserved; an unmapped label fails the job."""
    if len(set(mapping.values())) < len(mapping):
        raise ValueError(f"the mapping gives two values of {col_name} the same label")
    masked = F.when(F.isnull(col_name), F.lit(None))
    for label, replacement in mapping.items():
        masked = masked.when(F.col(col_name) == label, replacement)
    return masked.otherwise(
        F.raise_error(f"the mapping lacks a value of {col_name}")
    ).cast("string")


def mask_revenue_types(
    revenue: DataFrame, mapping: Mapping[str, str] = NEUTRAL_TYPES
) -> DataFrame:
    """Mask revenue types and drop the description and channel columns, which would reveal them."""
    masked_type = relabel("revenue_type", mapping).alias("masked_type")
    return revenue.select("transaction_date", "transaction_amount", masked_type)
