"""Read a delivery of CSV feed files as numbered lines: feed_name, file_name, line_no, line_text."""

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.parallel import run_in_parallel
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import FEED_SCHEMAS, INPUT_SCHEMAS
from tallyhouse.sources.scratch import materialize_lookup, spill


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read feed lines from the folder's `feed_lines` table, falling back to its CSV files."""
    if Folder(spark, folder).has("feed_lines.parquet"):
        return read_input(spark, folder, "feed_lines")
    return read_csv_folder(spark, folder)


def list_delivered_feeds(spark: SparkSession, path: str) -> set[str]:
    """Return the feeds with files in the folder, or all feeds if it has a `feed_lines` table."""
    folder = Folder(spark, path)
    if folder.has("feed_lines.parquet"):
        return set(FEED_SCHEMAS)
    return {
        feed
        for feed, paths in _group_paths_by_feed(folder).items()
        if spark.read.text(paths, recursiveFileLookup=True).inputFiles()
    }


def read_event_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manually maintained `special_events_calendar` from Parquet or CSV with a header."""
    name = "special_events_calendar"
    if Folder(spark, folder).has(f"{name}.parquet"):
        return read_input(spark, folder, name)
    return spark.read.csv(
        f"{folder}/{name}.csv", INPUT_SCHEMAS[name], header=True, escape='"'
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from UTF-8 files named `<feed>*.csv[.gz]` or anywhere under `<feed>/`.

    Large files are read in parallel without sorting the text: each line number is the line's
    position in its split plus the line count of the preceding splits. The text is first staged on
    shared storage, because Spark may split a file differently on each read.
    """
    folder = Folder(spark, path)
    paths_by_feed = _group_paths_by_feed(folder)
    if not paths_by_feed:
        raise FileNotFoundError(f"there are no feed files in {path}")

    def stage_feed(feed: str) -> DataFrame:
        text_df = spark.read.text(
            paths_by_feed[feed], lineSep="\n", recursiveFileLookup=True
        )
        indexed_df = text_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
        return spill(indexed_df).withColumn("feed_name", F.lit(feed))

    staged_df = reduce(
        DataFrame.union, run_in_parallel(spark, stage_feed, paths_by_feed)
    )
    split_keys = ["file_path", "file_block_start"]
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    split_offsets_df = (
        staged_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", last_line_no - F.col("last_serial"))
        .withColumn("file_name", _relative_to(folder, F.col("file_path")))
    )
    return (
        staged_df.join(materialize_lookup(split_offsets_df), split_keys)
        .withColumn("line_no", F.col("serial") + F.col("shift"))
        .select(*INPUT_SCHEMAS["feed_lines"].names)
    )


def _group_paths_by_feed(folder: Folder) -> dict[str, list[str]]:
    """Group the folder's paths by feed, escaping glob characters so Spark reads them literally."""
    paths_by_feed = defaultdict(list)
    for name in folder.names():
        if match := re.fullmatch(rf"({'|'.join(FEED_SCHEMAS)})(.*\.csv(\.gz)?)?", name):
            paths_by_feed[match[1]].append(
                re.sub(r"[][{}*?\\]", r"\\\g<0>", folder / name)
            )
    return paths_by_feed


def _relative_to(folder: Folder, uri: Column) -> Column:
    scheme_and_host = "[^/]*(?://[^/]*)?+"
    relative_path = F.regexp_extract(
        uri, f"{scheme_and_host}(?:/[^/]*){{{folder.depth()}}}/(.*)", 1
    )
    # Plus signs are literal in paths, so escape them to stop url_decode turning them into spaces.
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
