"""Rebuild the whole warehouse, from CSV files to reporting views, in one restartable batch."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.functions.text import sql_string_literal
from tallyhouse.operators.calendar import CALENDAR_RANGE
from tallyhouse.operators.marts import REVENUE_WINDOW
from tallyhouse.operators.revenue import STANDARD_RULES, BankRules
from tallyhouse.plans.batch import open_batch
from tallyhouse.plans.bronze import load_bronze
from tallyhouse.plans.gold import publish_gold
from tallyhouse.plans.quality import run_quality_checks
from tallyhouse.plans.silver import load_calendar, load_silver
from tallyhouse.sources.deliveries import read_event_list
from tallyhouse.sources.warehouse import Warehouse


def refresh_warehouse(
    source_dir: str,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    salt: str | None = None,
    batch_id: str | None = None,
    *,
    rules: BankRules = STANDARD_RULES,
    calendar: DateRange = CALENDAR_RANGE,
    revenue_window: DateRange = REVENUE_WINDOW,
) -> str:
    """Load the feeds and event list in `source_dir` through all layers and return the batch ID.

    If a step fails, `BatchFailed` reports the batch ID; rerun with that `batch_id` to resume the
    remaining steps. If `salt` is set, revenue amounts are masked in silver and downstream layers.
    """
    with open_batch(warehouse, batch_id) as batch:
        load_bronze(batch, source_dir)
        load_silver(batch, salt=salt, rules=rules)
        load_calendar(batch, read_event_list(warehouse.spark, source_dir), calendar)
        publish_gold(batch, as_of, revenue_window)
        run_quality_checks(batch)
    return batch.batch_id


def compute_control_totals(
    warehouse: Warehouse, layer: str, sum_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return the row count and control total of each table or view, read through the catalog.

    `sum_columns` maps each table to the column to sum, or to None for a row count only.
    """
    totals = [
        warehouse.spark.table(warehouse.name(layer, table)).selectExpr(
            f"{sql_string_literal(layer)} AS layer",
            f"{sql_string_literal(table)} AS table_name",
            "count(*) AS row_count",
            f"CAST({f'sum({column})' if column else 'NULL'} AS {MONEY_TOTAL_TYPE}) AS control_total",
        )
        for table, column in sum_columns.items()
    ]
    return reduce(DataFrame.unionByName, totals)
