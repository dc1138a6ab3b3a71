"""Tables maintained incrementally from the daily exports of the order feed."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import utc_now
from tallyhouse.operators import exports as changes
from tallyhouse.operators.customers import build_customer_dimension
from tallyhouse.operators.product_states import (
    compute_changed_product_states,
    build_product_states,
    summarise_states,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import create_local_df
from tallyhouse.sources.journal import JsonLinesLog
from tallyhouse.sources.schemas import (
    CLEANED_SCHEMAS,
    INPUT_SCHEMAS,
    INT,
    TIMESTAMP_NTZ,
    MONEY,
    get_column_types,
    build_schema,
)
from tallyhouse.sources.scratch import checkpoint, spill
from tallyhouse.sources.tables import KEY_RANGE, KeyedTable, collect_key_ranges

MIN_ORDERS_PER_RANGE = 1 << 16
_STARTING_RANGES, _MAX_RANGES = 256, 1024


class IncrementalTable(ABC):
    """A table initialized from the order history and updated incrementally from exports.

    Exports are recorded as applied only after their changes are committed, and writes are
    idempotent, so a job that fails at any point can safely be rerun.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.table = KeyedTable(spark, f"{path}/table", schema, key)
        ledger_schema = build_schema(export_no=INT, applied_at=TIMESTAMP_NTZ)
        self._ledger = JsonLinesLog(spark, f"{path}/applied_exports", ledger_schema)

    def start(self, orders: DataFrame) -> None:
        """Run the initial load from raw order lines, unless the table already exists."""
        if not self.table.exists():
            self._store_start(orders.withColumn("export_no", F.lit(None).cast(INT)))

    def apply(self, exports: DataFrame) -> list[int]:
        """Apply all pending exports in full, in a single pass, and return their export numbers."""
        if not self.table.exists():
            raise RuntimeError("start the table before applying exports to it")
        incoming = exports.select("export_no").distinct()
        pending = incoming.join(self.applied_exports(), "export_no", "left_anti")
        export_nos = sorted(row.export_no for row in pending.collect())
        if export_nos:
            self._store_changes(
                exports.filter(F.col("export_no").isin(export_nos)), export_nos[0]
            )
            now = utc_now()
            self._ledger.append(
                *(
                    {"export_no": export_no, "applied_at": now}
                    for export_no in export_nos
                )
            )
        return export_nos

    def applied_exports(self) -> DataFrame:
        return self._ledger.read()

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _store_start(self, lines: DataFrame) -> None:
        """Write the initial table from raw order lines with a null export_no."""

    @abstractmethod
    def _store_changes(self, exports: DataFrame, min_export_no: int) -> None:
        """Merge `exports` into the table. `min_export_no` is their lowest export number."""


class OrderFacts(IncrementalTable):
    """The order fact table, in which a re-exported order replaces all its existing lines.

    Each line also stores its list price and export_no. The table is partitioned by order number
    range, so historical orders unaffected by an export are never joined or shuffled again. A range
    spans at least `min_range` order numbers; its width is fixed during the initial load.
    """

    SCHEMA = build_schema(
        **get_column_types(CLEANED_SCHEMAS["order_details"]),
        prod_retail_price=MONEY,
        export_no=INT,
    )

    def __init__(
        self, spark: SparkSession, root: str, min_range: int = MIN_ORDERS_PER_RANGE
    ):
        super().__init__(spark, f"{root}/order_details", self.SCHEMA, changes.ORDER_KEY)
        self._min_range = min_range
        self._layout = Folder(spark, f"{root}/order_details/orders_per_range")
        self._laid_out()

    def read(self, key_ranges: Collection[int] | None = None) -> DataFrame:
        return self._laid_out().read(key_ranges)

    def with_range(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn(KEY_RANGE, F.expr(self._laid_out().key_range or "0"))

    def winning_lines(self, exports: DataFrame, min_export_no: int) -> DataFrame:
        # In-order exports have no conflicting rows, so Parquet statistics skip every file.
        existing = self.read(collect_key_ranges(self.with_range(exports)))
        conflict_candidates = existing.filter(F.col("export_no") >= min_export_no)
        return changes.winning_lines(
            conflict_candidates, exports.select(*self.SCHEMA.names)
        )

    def _laid_out(self) -> KeyedTable:
        """Return the table with its partition expression set. The modulo caps the partition count."""
        for width in self._layout.names():
            self.table.key_range = (
                f"int(nvl(pmod(order_num DIV {int(width)}, {_MAX_RANGES}), -1))"
            )
        return self.table

    def _store_start(self, lines: DataFrame) -> None:
        if not self._layout.names():
            low, high = lines.approxQuantile("order_num", [0.01, 0.99], 0.005) or [0, 0]
            self._layout.touch(
                str(max(self._min_range, int(high - low) // _STARTING_RANGES))
            )
        self._laid_out().replace(lines)

    def _store_changes(self, exports: DataFrame, min_export_no: int) -> None:
        self.table.upsert(self.winning_lines(exports, min_export_no))


class CustomerDimension(IncrementalTable):
    """The customer dimension, with is_new and last_export_no.

    Each row stores its source order line, so updates never rescan the order history.
    """

    def __init__(self, spark: SparkSession, root: str):
        empty_df = create_local_df(spark, [], INPUT_SCHEMAS["order_exports"])
        schema = self._rows(changes.aggregate_customer_states(empty_df)).schema
        super().__init__(spark, f"{root}/dim_customers", schema, ["cust_num"])

    def read(self) -> DataFrame:
        return self.table.read().drop("latest_line")

    def _store_start(self, lines: DataFrame) -> None:
        self.table.replace(self._rows(changes.aggregate_customer_states(lines)))

    def _store_changes(self, exports: DataFrame, min_export_no: int) -> None:
        incoming = changes.aggregate_customer_states(exports)
        self.table.upsert(
            self._rows(
                changes.merge_incoming_customer_states(self.table.read(), incoming)
            )
        )

    @staticmethod
    def _rows(states: DataFrame) -> DataFrame:
        return build_customer_dimension(
            states, "is_new", "last_export_no", "latest_line"
        )


class ProductSummary(IncrementalTable):
    """The product summary and the merged order lines (`facts`) it is derived from.

    Exports update only the rows of the affected SKUs. This is correct only while the summary and
    facts are in sync, so a marker file records each consistent pair of versions. If a job fails
    between the two writes, the next run first rebuilds the summary from the facts.
    """

    def __init__(
        self, spark: SparkSession, root: str, min_range: int = MIN_ORDERS_PER_RANGE
    ):
        self._folder = Folder(spark, f"{root}/product_summary")
        self.facts = OrderFacts(spark, self._folder.path, min_range)
        empty_df = self.facts.with_range(create_local_df(spark, [], OrderFacts.SCHEMA))
        super().__init__(
            spark,
            self._folder.path,
            build_product_states(empty_df).schema,
            ["prod_sku"],
        )

    def read(self) -> DataFrame:
        return summarise_states(self.table.read())

    def _store_start(self, lines: DataFrame) -> None:
        self.facts.start(lines)
        self._rebuild()

    def _store_changes(self, exports: DataFrame, min_export_no: int) -> None:
        if not self._folder.has(self._pairing_mark()):
            self._rebuild()
        upserts = spill(
            self.facts.with_range(self.facts.winning_lines(exports, min_export_no))
        )
        states = checkpoint(
            compute_changed_product_states(self.table.read(), self._lines_in, upserts)
        )
        self.table.upsert(
            states.filter("lines > 0"), states.filter("lines = 0").select("prod_sku")
        )
        self.facts.table.upsert(upserts)
        self._folder.touch(self._pairing_mark())

    def _lines_in(self, key_ranges: Collection[int] | None = None) -> DataFrame:
        return self.facts.with_range(self.facts.read(key_ranges))

    def _rebuild(self) -> None:
        self.table.replace(build_product_states(self._lines_in()))
        self._folder.touch(self._pairing_mark())

    def _pairing_mark(self) -> str:
        summary_version, facts_version = (
            table.versions.current()[-1] for table in (self.table, self.facts.table)
        )
        return f"in_step/{summary_version.number}-{facts_version.number}"
