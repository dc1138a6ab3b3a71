"""Export a masked copy of the business data for external sharing."""

from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text_key
from tallyhouse.operators.customers import is_guest
from tallyhouse.operators.marts import customer_totals, ltv_bucket_sql
from tallyhouse.operators.revenue import masked_revenue
from tallyhouse.parallel import run_in_parallel
from tallyhouse.privacy.customers import PII_COLUMNS, pseudonymize, randomize_locations
from tallyhouse.privacy.demographics import generalize_demographics, require_k_anonymity
from tallyhouse.privacy.figures import perturb_measures
from tallyhouse.privacy.labels import mask_revenue_types
from tallyhouse.privacy.phrases import MASK, TermMasker
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import BRONZE_SCHEMAS, CAMPAIGN_COUNTERS, INT, MONEY
from tallyhouse.sources.scratch import spill, staged
from tallyhouse.sources.tables import Table

# Exported datasets, mapped to their date columns.
DATASET_DATE_COLUMNS = {
    "order_details": "order_date",
    "revenue": "transaction_date",
    "email_campaigns": "send_date",
    "facebook_data": "facebook_date",
    "instagram_data": "instagram_date",
}

# Label columns in which sensitive terms are masked, as (dataset, column) pairs.
LABEL_COLUMNS = (
    ("order_details", "cust_status"),
    ("email_campaigns", "email_audience"),
    ("email_campaigns", "send_weekday"),
)
# IDs must remain unchanged, so a sensitive term in an ID can only be rejected or accepted.
ID_COLUMNS = ("prod_sku", "unique_id")


class LeakFound(RuntimeError):
    """The staged files contained unmasked sensitive data and were not published."""


def export_masked(
    raw_tables: Mapping[str, DataFrame],
    terms: DataFrame,
    places: DataFrame,
    target: str,
    salt: str,
    accept_terms_in_ids: bool = False,
    write: Callable[[DataFrame, str], None] | None = None,
) -> None:
    """Write the five masked datasets to `<target>/<dataset>`, without the salt or any mapping.

    Datasets are staged in the shared directory and published only if they pass the leak check.
    `target` never mixes two exports: this function deletes nothing there, so it rejects a target
    with an existing export. To replace one, pass a `write(df, path)` callback that overwrites.
    """
    spark = terms.sparkSession
    masker = TermMasker(terms)
    folder = Folder(spark, target)
    if write is None and any(map(folder.has, DATASET_DATE_COLUMNS)):
        raise FileExistsError(
            f"{target} holds an earlier export; remove it or name another target"
        )

    masked = build_masked_datasets(raw_tables, masker, places, salt)
    staging_contexts = [
        staged(masked[name], publish_as=None if write else folder / name)
        for name in masked
    ]
    with ExitStack() as stack:
        staged_dfs = dict(
            zip(
                masked,
                run_in_parallel(spark, stack.enter_context, staging_contexts),
                strict=True,
            )
        )
        require_no_leaks(
            staged_dfs, raw_tables["order_details"], masker, accept_terms_in_ids
        )
        if write:
            run_in_parallel(
                spark, lambda name: write(staged_dfs[name], folder / name), staged_dfs
            )


def build_masked_datasets(
    raw_tables: Mapping[str, DataFrame],
    masker: TermMasker,
    places: DataFrame,
    salt: str,
) -> dict[str, DataFrame]:
    """Mask names, locations and measures in all rows of the raw tables, preserving dates and IDs."""
    orders = perturb_measures(
        raw_tables["order_details"],
        salt,
        ["quantity"],
        _get_columns_by_type("order_details", MONEY),
    )
    orders = randomize_locations(pseudonymize(orders, salt), places, salt)
    campaigns = perturb_measures(raw_tables["email_campaigns"], salt, CAMPAIGN_COUNTERS)
    masked = {
        "order_details": orders.select(*BRONZE_SCHEMAS["order_details"].names),
        "revenue": mask_revenue_types(
            masked_revenue(raw_tables["bank_transactions"], salt)
        ),
        "email_campaigns": campaigns.drop("email_title", "email_subject"),
    }
    for channel in ("facebook_data", "instagram_data"):
        masked[channel] = perturb_measures(
            raw_tables[channel], salt, _get_columns_by_type(channel, INT)
        )
    for name, column in LABEL_COLUMNS:
        masked[name] = masker.mask(masked[name], column).drop("replacements")
    return masked


def require_no_leaks(
    datasets: Mapping[str, DataFrame],
    raw_orders: DataFrame,
    masker: TermMasker,
    accept_terms_in_ids: bool = False,
) -> None:
    """Raise if the export has a real name or email, or a sensitive term outside a placeholder."""
    text_dfs = [
        _texts(df) for df in datasets.values() if "string" in dict(df.dtypes).values()
    ]
    unmasked_fragment = F.explode(F.split("value", rf"\Q{MASK}\E"))
    fragments = (
        reduce(DataFrame.union, text_dfs)
        .distinct()
        .withColumn("value", unmasked_fragment)
    )
    term_leaks = masker.mask(fragments, "value").filter(F.col("replacements") > 0)
    pii_leaks = _get_pii_values(datasets["order_details"]).join(
        _get_pii_values(raw_orders), "value"
    )

    leaks = term_leaks.select("kind").union(pii_leaks.select(F.lit("person")))
    leak_counts = Counter(dict(leaks.groupBy("kind").count().collect()))
    if leak_counts["person"]:
        raise LeakFound(f"{leak_counts['person']} true names or emails were written")
    if leak_counts["label"]:
        raise LeakFound(f"{leak_counts['label']} texts with listed terms were written")
    if leak_counts["id"] and not accept_terms_in_ids:
        raise LeakFound(f"{leak_counts['id']} SKUs or campaign ids hold listed terms")


def release_demographics(
    customers: DataFrame, lines: DataFrame, target: str, k: int = 5
) -> DataFrame:
    """Write generalized customer demographics and LTV buckets to the table at `target`.

    The table excludes cust_num and suppressed customers. It replaces the previous release only
    after the written data is verified to have at least `k` rows per group. The returned DataFrame
    has one row per cust_num; it is for validation only and must not be shared.
    """
    ltv_bucket = F.when(
        F.isnotnull("detail_level"), F.expr(ltv_bucket_sql("cust_total_spend"))
    )
    generalized = generalize_demographics(customers, k)
    demographics = generalized.join(customer_totals(lines), "cust_num", "left")
    demographics = spill(
        demographics.select(*generalized.columns, ltv_bucket.alias("cust_ltv_bucket"))
    )
    anonymized = demographics.filter(F.isnotnull("detail_level")).drop("cust_num")
    # Sort the output, since the row order left by the join could reveal cust_num.
    Table(demographics.sparkSession, target, anonymized.schema).replace(
        anonymized.orderBy(*anonymized.columns),
        verify=lambda df: require_k_anonymity(df, k),
    )
    return demographics


def build_export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and date range of each dataset, read from the exported files."""

    def summarize_dataset(name: str) -> DataFrame:
        date_col = F.col(DATASET_DATE_COLUMNS[name]).cast("date")
        return spark.read.parquet(f"{folder}/{name}").select(
            F.lit(name).alias("data_set"),
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, summarize_dataset, DATASET_DATE_COLUMNS),
    )


def _get_columns_by_type(feed: str, data_type: object) -> list[str]:
    return [field.name for field in BRONZE_SCHEMAS[feed] if field.dataType == data_type]


def _texts(rows: DataFrame) -> DataFrame:
    """Unpivot string columns into values tagged as id or label, nulling out PII placeholders."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    label_cols = [
        F.col(name) for name in string_cols if name not in (*ID_COLUMNS, *PII_COLUMNS)
    ]
    pii_cols = [F.col(name) for name in string_cols if name in PII_COLUMNS]
    label_cols += [F.when(is_guest(col), col) for col in pii_cols]
    cols_by_kind = {
        "label": label_cols,
        "id": [F.col(name) for name in string_cols if name in ID_COLUMNS],
    }
    pairs = [
        F.struct(col, F.lit(kind))
        for kind, cols in cols_by_kind.items()
        for col in cols
    ]
    pair_type = "struct<value: string, kind: string>"
    return rows.select(
        F.inline(
            F.array(*(pair.cast(pair_type) for pair in pairs)).cast(
                f"array<{pair_type}>"
            )
        )
    )


def _get_pii_values(orders: DataFrame) -> DataFrame:
    first_name, last_name, email = (F.col(name) for name in PII_COLUMNS)
    values = F.explode(
        F.array(F.when(~is_guest(first_name), first_name), last_name, email)
    ).alias("value")
    distinct_pii = orders.select(first_name, last_name, email).distinct()
    return (
        distinct_pii.select(values)
        .select(normalize_text_key("value").alias("value"))
        .distinct()
    )
