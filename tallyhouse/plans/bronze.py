"""Load CSV feeds into the typed bronze tables."""

from collections.abc import Iterable
from contextlib import ExitStack
from functools import cache, partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.feeds import (
    MAX_BAD_LINES,
    PARTITION_COLUMNS,
    build_file_report,
    validate_lines,
    rejected_lines,
    parse_valid_lines,
    exclude_failed_files,
)
from tallyhouse.plans.batch import Batch, Step
from tallyhouse.sources.deliveries import list_delivered_feeds, read_delivery
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.warehouse import Warehouse


def load_bronze(
    batch: Batch,
    source_dir: str,
    feeds: Iterable[str] = FEED_SCHEMAS,
    max_bad_lines: int = MAX_BAD_LINES,
) -> None:
    """Overwrite the bronze tables for `feeds` with the files in `source_dir`.

    Every line is validated once, before any table is modified. Invalid lines are quarantined in
    audit.rejected_lines and each file is recorded in audit.feed_files. A file with more than
    `max_bad_lines` invalid lines is skipped entirely, without blocking other files. A feed with no
    files fails the batch; that feed and all later feeds keep their existing bronze and audit rows.
    """
    warehouse, spark, feeds = batch.warehouse, batch.warehouse.spark, list(feeds)
    warehouse.create("bronze", feeds)
    warehouse.create("audit", ["rejected_lines", "feed_files"])
    exit_stack = ExitStack()

    # Both are evaluated lazily so that resuming after this layer doesn't require the source files.
    @cache
    def get_loadable_feeds() -> list[str]:
        return list(
            takewhile(list_delivered_feeds(spark, source_dir).__contains__, feeds)
        )

    @cache
    def get_validated_lines() -> DataFrame:
        lines = validate_lines(read_delivery(spark, source_dir), get_loadable_feeds())
        return exit_stack.enter_context(staged(lines, PARTITION_COLUMNS))

    def write_file_report() -> int:
        report = build_file_report(get_validated_lines(), max_bad_lines)
        return _replace_feed_audit_rows(
            warehouse, "feed_files", report, get_loadable_feeds()
        )

    def load_feed(feed: str, report: DataFrame) -> int:
        if feed not in get_loadable_feeds():
            raise FileNotFoundError(f"{source_dir} has no file of the feed {feed}")
        loadable_lines = exclude_failed_files(get_validated_lines(), report)
        return batch.replace("bronze", feed, parse_valid_lines(loadable_lines, feed))

    # Rerun the audit steps on restart until every feed is loaded: a missing file may arrive late.
    make_audit_step = partial(
        Step, "audit", durable=all(batch.has_loaded("bronze", feed) for feed in feeds)
    )
    with exit_stack:
        batch.run(
            [
                make_audit_step(
                    "rejected_lines",
                    lambda: quarantine_rejected_lines(
                        warehouse, get_validated_lines(), get_loadable_feeds()
                    ),
                )
            ]
        )
        batch.run([make_audit_step("feed_files", write_file_report)])
        file_report = warehouse.table("audit", "feed_files").for_join()
        batch.run(
            [
                Step("bronze", feed, partial(load_feed, feed, file_report))
                for feed in feeds
            ]
        )


def quarantine_rejected_lines(
    warehouse: Warehouse,
    validated_lines: DataFrame,
    feeds: Iterable[str] = FEED_SCHEMAS,
) -> int:
    """Write lines that failed validation to audit.rejected_lines, with their rejection reasons."""
    return _replace_feed_audit_rows(
        warehouse, "rejected_lines", rejected_lines(validated_lines), list(feeds)
    )


def _replace_feed_audit_rows(
    warehouse: Warehouse, table: str, df: DataFrame, feeds: list[str]
) -> int:
    """Replace an audit table's rows for `feeds`, preserving the rows for all other feeds."""
    other_feed_rows = warehouse.read("audit", table).filter(
        ~F.col("feed_name").isin(feeds)
    )
    return warehouse.replace("audit", table, df.unionByName(other_feed_rows))
