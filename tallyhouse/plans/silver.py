"""Rebuild the cleaned silver tables from the bronze layer."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange
from tallyhouse.operators import calendar, marketing
from tallyhouse.operators.customers import dim_customers
from tallyhouse.operators.orders import dim_products, order_lines
from tallyhouse.operators.quality import find_duplicate_keys
from tallyhouse.operators.revenue import (
    STANDARD_RULES,
    BankRules,
    masked_revenue,
    revenue,
)
from tallyhouse.plans.batch import Batch, Step
from tallyhouse.sources.schemas import LOAD_TIME, TIMESTAMP_NTZ
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MASKED = "_MASKED"


class SilverTableSpec(NamedTuple):
    """A silver table's bronze source and cleaning transformation."""

    feed: str
    clean: Callable[[DataFrame], DataFrame]


def build_table_specs(
    salt: str | None = None, rules: BankRules = STANDARD_RULES
) -> dict[str, SilverTableSpec]:
    """Return the silver table specs in load order. If `salt` is set, revenue amounts are masked."""
    to_revenue = revenue if salt is None else partial(masked_revenue, salt=salt)
    return {
        "order_details": SilverTableSpec("order_details", order_lines),
        "dim_customers": SilverTableSpec("order_details", dim_customers),
        "dim_products": SilverTableSpec("order_details", dim_products),
        "revenue": SilverTableSpec(
            "bank_transactions", partial(to_revenue, rules=rules)
        ),
        "facebook_data": SilverTableSpec("facebook_data", marketing.facebook_days),
        "instagram_data": SilverTableSpec("instagram_data", marketing.instagram_days),
        "email_campaigns": SilverTableSpec(
            "email_campaigns", marketing.email_campaigns
        ),
    }


def load_silver(
    batch: Batch,
    raw_tables: Mapping[str, DataFrame] | None = None,
    tables: Iterable[str] | None = None,
    salt: str | None = None,
    rules: BankRules = STANDARD_RULES,
) -> list[str]:
    """Overwrite all seven silver tables, or only those in `tables`, adding the load timestamp.

    Reads from the bronze layer, or from `raw_tables` if the typed feeds are stored elsewhere. After
    a failure, the remaining tables are left unchanged. If `salt` is set, only masked revenue amounts
    are written; the paths of earlier versions that still contain unmasked amounts are logged and
    returned for their owner to delete.
    """
    warehouse = batch.warehouse
    specs = build_table_specs(salt, rules)
    tables = list(specs if tables is None else tables)
    warehouse.create("silver", tables)

    def load_table(table: str) -> int:
        feed, clean = specs[table]
        source = (
            warehouse.read_loaded("bronze", feed)
            if raw_tables is None
            else raw_tables[feed]
        )
        row_count = batch.replace(
            "silver", table, _with_load_time(clean(source), batch)
        )
        if table == "revenue" and salt:
            versions = warehouse.table("silver", table).versions
            versions.folder.touch(f"{versions.current()[0].name}/{_MASKED}")
        return row_count

    batch.run([Step("silver", table, partial(load_table, table)) for table in tables])
    unmasked_paths = find_unmasked_revenue_paths(warehouse) if salt else []
    for path in unmasked_paths:
        logger.warning("an earlier version still holds true amounts; remove %s", path)
    return unmasked_paths


def load_calendar(
    batch: Batch, raw_events: DataFrame, date_range: DateRange = calendar.CALENDAR_RANGE
) -> None:
    """Reload only the special events (from a manually entered list) and then the date dimension."""
    load_events(batch, raw_events)
    load_dim_date(batch, date_range)


def load_events(batch: Batch, raw_events: DataFrame) -> None:
    """Overwrite silver.special_events_calendar with the manually entered event list."""
    warehouse = batch.warehouse
    table = "special_events_calendar"
    warehouse.create("silver", [table])
    events = _with_load_time(calendar.parse_event_calendar(raw_events), batch)
    batch.run([Step("silver", table, partial(batch.replace, "silver", table, events))])


def load_dim_date(
    batch: Batch,
    date_range: DateRange = calendar.CALENDAR_RANGE,
    holidays: Collection[date] | None = None,
) -> None:
    """Replace silver.dim_date, using the events that `load_events` has stored.

    Days that several events claim are reported in audit.contested_event_days.
    """
    warehouse = batch.warehouse
    warehouse.create("silver", ["dim_date"])
    warehouse.create("audit", ["contested_event_days"])
    events = warehouse.read_loaded("silver", "special_events_calendar")

    def write_event_overlaps() -> int:
        overlaps = calendar.contested_event_days(events, date_range)
        return batch.replace("audit", "contested_event_days", overlaps)

    def write_dim_date() -> int:
        days = _with_load_time(calendar.dim_date(events, date_range, holidays), batch)
        return batch.replace(
            "silver", "dim_date", days, verify=_require_unique_date_keys
        )

    batch.run(
        [
            Step("audit", "contested_event_days", write_event_overlaps),
            Step("silver", "dim_date", write_dim_date),
        ]
    )


def find_unmasked_revenue_paths(warehouse: Warehouse) -> list[str]:
    """The folders of all stored versions of silver.revenue that hold true amounts."""
    versions = warehouse.table("silver", "revenue").versions
    all_versions = [*versions.superseded(), *versions.current()]
    return [
        version.path
        for version in all_versions
        if not versions.folder.has(f"{version.name}/{_MASKED}")
    ]


def _with_load_time(df: DataFrame, batch: Batch) -> DataFrame:
    """Add the batch load time, cast from a string as a datetime would use the system time zone."""
    return df.withColumn(
        LOAD_TIME, F.lit(batch.load_time.isoformat()).cast(TIMESTAMP_NTZ)
    )


def _require_unique_date_keys(days: DataFrame) -> None:
    if duplicate := find_duplicate_keys(days, "date_key").first():
        raise ValueError(f"the date dimension has {duplicate.date_key} more than once")
