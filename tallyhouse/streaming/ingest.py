"""Streaming ingestion of CSV feed lines."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.feeds import (
    PARTITION_COLUMNS,
    validate_lines,
    rejected_lines,
    parse_valid_lines,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import AUDIT_SCHEMAS, BRONZE_SCHEMAS, FEED_SCHEMAS
from tallyhouse.sources.scratch import staged
from tallyhouse.streaming.live_table import with_trigger

QUARANTINE_TABLE = "rejected_lines"
_SCHEMAS = {**BRONZE_SCHEMAS, QUARANTINE_TABLE: AUDIT_SCHEMAS[QUARANTINE_TABLE]}


class FeedIngest:
    """Appends valid lines to one bronze table per feed, and invalid lines to a quarantine table.

    A single stream reads and validates each line once, independently of the others. Whole files
    are never rejected, since the stream cannot tell when a file is complete. Each micro-batch is
    added to a table atomically as one folder, and a replayed batch skips tables it has already
    written, giving exactly-once output. Tables are stored as `<root>/<feed>.parquet`, so other
    jobs can use `root` as their input folder.
    """

    def __init__(self, lines_df: DataFrame, root: str):
        self.spark = lines_df.sparkSession
        self.root = root
        self._lines = lines_df

    def start(self, every: str | None = None) -> StreamingQuery:
        for table in _SCHEMAS:
            Folder(self.spark, self.root).make(f"{table}.parquet")
        writer = with_trigger(self._lines.writeStream, every).foreachBatch(self._store)
        return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self.start().awaitTermination()

    def read(self, table: str) -> DataFrame:
        """Read the committed batches of a feed table or the quarantine table."""
        df = self.spark.read.schema(_SCHEMAS[table]).parquet(
            f"{self.root}/{table}.parquet"
        )
        return df.drop("batch")

    def outcomes(self) -> DataFrame:
        """Count ingested lines by feed and outcome, which is `loaded` or the rejection reason."""
        loaded_dfs = [
            self.read(feed).select(F.lit(feed), F.lit("loaded"))
            for feed in FEED_SCHEMAS
        ]
        rejected_df = self.read(QUARANTINE_TABLE).select(
            "feed_name", F.col("reason").alias("outcome")
        )
        return (
            reduce(DataFrame.union, loaded_dfs, rejected_df)
            .groupBy("feed_name", "outcome")
            .agg(F.count("*").alias("line_count"))
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(validate_lines(batch_df), PARTITION_COLUMNS) as validated_df:
            tables = {
                feed: parse_valid_lines(validated_df, feed) for feed in FEED_SCHEMAS
            }
            tables[QUARANTINE_TABLE] = rejected_lines(validated_df)
            run_in_parallel(
                self.spark,
                lambda name: self._append(name, tables[name], batch_id),
                tables,
            )

    def _append(self, table: str, df: DataFrame, batch_id: int) -> None:
        folder = Folder(self.spark, f"{self.root}/{table}.parquet")
        partition_name = f"batch={batch_id}"
        if not folder.has(partition_name):
            temp_name = f"_{uuid.uuid4().hex}"
            df.write.parquet(folder / temp_name)
            folder.rename(temp_name, partition_name)
