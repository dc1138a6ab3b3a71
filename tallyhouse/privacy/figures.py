"""Mask quantities and amounts by scaling each row by a secret factor from 1.00 to 3.00.

All measures in a row share the same factor, which preserves their ratios, signs, zeros and nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import salted_bucket
from tallyhouse.sources.schemas import MASKED_MONEY

LOWEST_PERCENT, HIGHEST_PERCENT = 100, 300
_FACTOR_COLUMN = "_factor"


def with_scale_factor(
    df: DataFrame, salt: str, key_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add the scale factor column used by `scaled_amount` and `scaled_count`.

    The factor is derived from the salt and `key_cols` (default: all), so identical rows share it.
    """
    row_hash = F.xxhash64(*(key_cols or df.columns))
    num_buckets = HIGHEST_PERCENT - LOWEST_PERCENT + 1
    percent = LOWEST_PERCENT + salted_bucket(salt, "factor", row_hash, num_buckets)
    return df.withColumn(_FACTOR_COLUMN, percent.cast("decimal(3,0)") * F.expr("0.01"))


def scaled_amount(col_name: str) -> Column:
    """Scale an amount by the row's factor and round to the nearest cent, half away from zero."""
    return (F.col(col_name) * F.col(_FACTOR_COLUMN)).cast(MASKED_MONEY)


def scaled_count(col_name: str) -> Column:
    """Scale a count by the row's factor and round to the nearest integer, half away from zero."""
    return F.round(F.col(col_name) * F.col(_FACTOR_COLUMN)).cast("long")


def perturb_measures(
    df: DataFrame,
    salt: str,
    count_cols: Sequence[str] = (),
    amount_cols: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Scale the named columns in place, or into new columns if a `prefix` is given."""
    scaled = {prefix + name: scaled_count(name) for name in count_cols}
    scaled |= {prefix + name: scaled_amount(name) for name in amount_cols}
    return with_scale_factor(df, salt).withColumns(scaled).drop(_FACTOR_COLUMN)
