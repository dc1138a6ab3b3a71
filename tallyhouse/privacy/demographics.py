"""Generalize birth dates and locations to achieve k-anonymity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text_key
from tallyhouse.operators.hot_keys import SkewJoinTable
from tallyhouse.sources.scratch import checkpoint

QUASI_IDENTIFIERS = ("birth_year_from", "birth_year_to", "cust_state", "cust_city")

# (birth year bucket width, location columns to retain), ordered from finest to coarsest.
GENERALIZATION_LEVELS = (
    (1, ("cust_state", "cust_city")),
    (10, ("cust_state", "cust_city")),
    (10, ("cust_state",)),
    (10, ()),
    (None, ()),
)


def generalize_demographics(customers: DataFrame, k: int = 5) -> DataFrame:
    """Generalize each customer to the finest detail_level whose group has at least `k` customers.

    Each level groups only the customers not released at a finer level; null counts as a value.
    Customers remaining after the last level are suppressed: every column but cust_num is null.
    Levels are computed on counts per birth year and location, so `customers` is scanned only twice.
    """
    location_exprs = (
        normalize_text_key(name).alias(name) for name in ("cust_state", "cust_city")
    )
    profile = F.struct(F.year("cust_birth_date").alias("year"), *location_exprs).alias(
        "profile"
    )
    customer_profiles = customers.select("cust_num", profile)
    remaining = checkpoint(customer_profiles.groupBy("profile").count())
    released = None
    for level, (bucket_years, location_cols) in enumerate(
        GENERALIZATION_LEVELS, start=1
    ):
        generalized = remaining.select(
            "profile",
            "count",
            _generalized_struct(bucket_years, location_cols).alias("shown"),
        )
        group_sizes = generalized.groupBy("shown").agg(
            F.sum("count").alias("group_size")
        )
        valid_groups = SkewJoinTable(
            group_sizes.filter(F.col("group_size") >= k), "shown", load="group_size"
        )
        joined = checkpoint(valid_groups.join_to(generalized, "profile", "left"))
        matched = joined.filter(F.isnotnull("group_size")).withColumn(
            "detail_level", F.lit(level)
        )
        released = matched if released is None else released.unionByName(matched)
        remaining = joined.filter(F.isnull("group_size"))
    result = SkewJoinTable(released, "profile", load="count").join_to(
        customer_profiles, "cust_num", "left"
    )
    return result.select("cust_num", "detail_level", "shown.*", "group_size")


def require_k_anonymity(df: DataFrame, k: int) -> None:
    if (
        small_group_count := df.groupBy(*QUASI_IDENTIFIERS)
        .count()
        .filter(F.col("count") < k)
        .count()
    ):
        raise ValueError(
            f"{small_group_count} released groups have fewer than {k} customers"
        )


def _generalized_struct(
    bucket_years: int | None, location_cols: tuple[str, ...]
) -> Column:
    width = F.lit(bucket_years).cast("int")
    year = F.col("profile.year")
    start_year = year - F.pmod(year, width)
    location_exprs = (
        F.when(F.lit(name in location_cols), F.col(f"profile.{name}"))
        for name in QUASI_IDENTIFIERS[2:]
    )
    fields = zip(
        (start_year, start_year + width - 1, *location_exprs),
        QUASI_IDENTIFIERS,
        strict=True,
    )
    return F.struct(*(value.alias(name) for value, name in fields))
