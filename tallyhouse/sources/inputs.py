"""Readers for a folder of input tables, each stored as `<name>.parquet` (a file or a folder)."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import FEED_SCHEMAS, INPUT_SCHEMAS

# Cap the micro-batch size to limit the work lost if a query stops while processing a backlog.
MAX_BATCH_BYTES = 256 << 30


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    return df.select(*INPUT_SCHEMAS[name].names)


def read_raw_tables(
    spark: SparkSession, folder: str, feeds: Iterable[str] = FEED_SCHEMAS
) -> dict[str, DataFrame]:
    """Read already typed feeds, keyed by name. They can be used in place of the bronze layer."""
    return {feed: read_input(spark, folder, feed) for feed in feeds}


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    entry = f"{name}.parquet"
    if Folder(spark, folder).has_file(entry):
        # The file source requires a directory or a glob, so express a single file as a glob.
        entry = f"{{{entry}}}"
    return reader.parquet(f"{folder}/{entry}")


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of job results, without starting a Python worker."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
