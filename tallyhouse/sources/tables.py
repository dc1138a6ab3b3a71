"""Parquet tables with atomic overwrites and upserts, so readers never see a partial write."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.sources.files import Folder, write_and_count
from tallyhouse.sources.inputs import create_local_df
from tallyhouse.sources.schemas import INT, get_column_types, build_schema
from tallyhouse.sources.scratch import broadcast_if_small, can_broadcast
from tallyhouse.sources.versions import CHANGES, COMPACTED, TableVersion, VersionStore

KEY_RANGE = "key_range"
# Compaction rewrites the snapshot once the change sets reach this fraction of its size.
_REWRITE_THRESHOLD = 0.25


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them. A missing column raises an error."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def collect_key_ranges(df: DataFrame) -> list[int]:
    """Collect the distinct values of the `KEY_RANGE` column, whose cardinality is bounded."""
    return df.agg(F.collect_set(KEY_RANGE)).first()[0]


class Table:
    """A table that is fully overwritten on each write. It reads as empty until first written."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.versions = VersionStore(spark, root)

    def exists(self) -> bool:
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        versions = self.versions.current()
        return (
            self._scan(versions[0].path)
            if versions
            else create_local_df(self.spark, [], self.schema)
        )

    def for_join(self) -> DataFrame:
        """Read the table, adding a broadcast hint if it is small enough."""
        df = self.read()
        paths = [version.path for version in self.versions.current()]
        return broadcast_if_small(df, df.count(), paths)

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Overwrite the table with `df` and return the row count.

        `verify` is called on the written data before the commit and can raise to abort it.
        """
        with self.versions.draft() as version:
            row_count = self._write(conform_to_schema(df, self.schema), version.path)
            if verify:
                verify(self._scan(version.path))
        return row_count

    def _write(self, df: DataFrame, path: str) -> int:
        return write_and_count(df, path)

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)


class KeyedTable(Table):
    """A merge-on-read table in which upserted rows replace all existing rows with the same key.

    Upserts are idempotent and write only a change set. After `compact_after` upserts, the change
    sets are compacted into one; the snapshot is rewritten only when they reach a significant
    fraction of its size. Write cost therefore scales with the changes rather than the table.

    `key` holds SQL expressions over the table's columns, compared with null-safe equality.
    `key_range` is a SQL expression that maps a key to one of a bounded set of integers. If given,
    it partitions the snapshot, and reads join the changed keys only against affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 16,
        key_range: str | None = None,
    ):
        super().__init__(spark, root, schema)
        self.key = key
        self.compact_after = compact_after
        self.key_range = key_range
        self._change_schema = build_schema(
            **get_column_types(schema), _deleted=BooleanType(), _version=INT
        )

    def read(self, key_ranges: Collection[int] | None = None) -> DataFrame:
        """Read the current rows. If `key_ranges` is given, all other partitions are pruned."""
        versions = self.versions.current()
        if not versions:
            return super().read()
        snapshot, *change_sets = versions
        range_filter = (
            F.lit(True)
            if key_ranges is None
            else F.col(KEY_RANGE).isin(list(key_ranges))
        )
        df = self._scan_ranges(snapshot.path).filter(range_filter)
        if change_sets:
            changes_df, changed_keys_df, affected_ranges = self._newest(
                change_sets, range_filter
            )
            in_affected_range = F.col(KEY_RANGE).isin(affected_ranges)
            unchanged_df = df.filter(in_affected_range).join(
                changed_keys_df, self._same_key(), "left_anti"
            )
            upserted_df = changes_df.filter(~F.col("_deleted")).select(*df.columns)
            df = df.filter(~in_affected_range).union(unchanged_df).union(upserted_df)
        return df.drop(KEY_RANGE)

    def upsert(self, df: DataFrame, deletes_df: DataFrame | None = None) -> None:
        """Upsert `df` by key and delete the keys in `deletes_df`.

        `deletes_df` needs only the key columns. For a key in both, the upsert takes precedence.
        """
        versions = self.versions.current()
        if not versions:
            self.replace(df)
            return
        changes_df = conform_to_schema(df, self.schema).withColumn(
            "_deleted", F.lit(False)
        )
        if deletes_df is not None:
            tombstones_df = deletes_df.withColumn("_deleted", F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        with self.versions.draft(CHANGES) as version:
            changes_df.withColumn("_version", F.lit(version.number)).write.parquet(
                version.path
            )
        if len(versions) >= self.compact_after:
            snapshot_size, *change_set_sizes = (
                Folder(self.spark, v.path).size() for v in [*versions, version]
            )
            self.compact(
                rewrite=sum(change_set_sizes) >= _REWRITE_THRESHOLD * snapshot_size
            )

    def compact(self, rewrite: bool = True) -> None:
        """Compact the change sets into a new snapshot, or one change set if `rewrite` is False.

        Versions superseded by the previous compaction are deleted first. This bounds storage for
        a long-running stream while giving in-flight readers time to finish.
        """
        self.versions.release_superseded()
        if rewrite:
            self.replace(self.read())
        elif change_sets := self.versions.current()[1:]:
            changes_df, _, _ = self._newest(change_sets, F.lit(True))
            with self.versions.draft(COMPACTED) as version:
                changes_df.drop(KEY_RANGE).write.parquet(version.path)

    def _newest(
        self, change_sets: Sequence[TableVersion], range_filter: Column
    ) -> tuple[DataFrame, DataFrame, list[int]]:
        """Return each matching key's latest changes, those keys for joining, and their ranges."""
        changes = self.spark.read.schema(self._change_schema)
        changes = changes.parquet(*(version.path for version in change_sets))
        changes = changes.withColumn(KEY_RANGE, F.expr(self.key_range or "0")).filter(
            range_filter
        )
        key_cols = [
            F.expr(key_expr).alias(f"_key{i}") for i, key_expr in enumerate(self.key)
        ]
        key_bytes = F.octet_length(
            F.concat_ws("", *(col.cast("string") for col in key_cols))
        )
        row_count, size_bytes, affected_ranges = changes.agg(
            F.count("*"), F.zeroifnull(F.sum(key_bytes)), F.collect_set(KEY_RANGE)
        ).first()

        changed_keys_df = changes.groupBy(*key_cols).agg(
            F.max("_version").alias("_newest")
        )
        if can_broadcast(self.spark, row_count, size_bytes):
            changed_keys_df = F.broadcast(changed_keys_df)
        if len(change_sets) > 1:
            is_latest = F.col("_version") == F.col("_newest")
            changes = changes.join(
                changed_keys_df, [*self._same_key(), is_latest], "left_semi"
            )
        return changes, changed_keys_df, affected_ranges

    def _same_key(self) -> list[Column]:
        return [
            F.expr(f"({key_expr}) <=> _key{i}") for i, key_expr in enumerate(self.key)
        ]

    def _scan_ranges(self, path: str) -> DataFrame:
        if not self.key_range:
            return self._scan(path).withColumn(KEY_RANGE, F.lit(0))
        schema = build_schema(**get_column_types(self.schema), **{KEY_RANGE: INT})
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, df: DataFrame, path: str) -> int:
        if not self.key_range:
            return super()._write(df, path)
        with_range_df = df.withColumn(KEY_RANGE, F.expr(self.key_range))
        return write_and_count(
            with_range_df.hint("rebalance", KEY_RANGE), path, [KEY_RANGE]
        )
