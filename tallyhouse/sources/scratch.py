"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder, write_and_count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A stored table is broadcast only if it is within both limits. The row limit can be set per session.
BROADCAST_ROWS_SETTING = "spark.tallyhouse.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_FILE_BYTES = 16 << 20

_run_folders: dict[str, tuple[Folder, str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A session on a single machine may leave the setting out; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = temp_dir
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage. It is cleaned up when the run ends."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage. Cheaper than `spill` for narrow aggregates."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this allows column pruning downstream."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spill")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(
    rows: DataFrame, partition_by: Sequence[str] = (), publish_as: str | None = None
) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet, partitioned by `partition_by`, for the duration of a `with` block.

    If `publish_as` is given and the block succeeds, the files are moved to that new folder. They
    are rewritten only if they cannot be renamed, e.g. across file systems.
    """
    spark = rows.sparkSession
    folder = Folder(spark, _get_run_folder(spark))
    name = uuid.uuid4().hex
    try:
        rows.write.partitionBy(*partition_by).parquet(folder.claim(name))
        staged_df = spark.read.schema(rows.schema).parquet(folder / name)
        yield staged_df
        if publish_as and not folder.hand_over(name, publish_as):
            staged_df.write.partitionBy(*partition_by).parquet(publish_as)
    finally:
        folder.release(name)


def can_broadcast(spark: SparkSession, row_count: int, size_bytes: int) -> bool:
    """Return whether the row count and total size are both within the broadcast limits."""
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)))
    return row_count <= max_rows and size_bytes <= MAX_BROADCAST_FILE_BYTES


def broadcast_if_small(
    rows: DataFrame, row_count: int, paths: Iterable[str]
) -> DataFrame:
    """Add a broadcast hint if `row_count` and the size of the source `paths` are within limits."""
    spark = rows.sparkSession
    size_bytes = sum(Folder(spark, path).size() for path in paths)
    return F.broadcast(rows) if can_broadcast(spark, row_count, size_bytes) else rows


class MaterializedLookup:
    """A lookup table materialized as the right side of a join whose left side may be skewed.

    Its size is measured during the write, and `for_join` has a broadcast hint only if it is small.
    Larger lookups are shuffled, and adaptive query execution (AQE) splits the skewed partitions.
    AQE can do that against a stored table, but not against an aggregation in the same stage.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        path = new_scratch_path(spark, "lookup")
        # Also measure the uncompressed strings, which can be far larger than the Parquet files.
        string_cols = [rows[name] for name, dtype in rows.dtypes if dtype == "string"]
        string_bytes = F.octet_length(F.concat_ws("", *string_cols))
        observation = Observation()
        self.count = write_and_count(
            rows.observe(observation, F.sum(string_bytes).alias("bytes")), path
        )
        size_bytes = max(Folder(spark, path).size(), observation.get["bytes"] or 0)
        self.rows = spark.read.schema(rows.schema).parquet(path)
        self.is_small = can_broadcast(spark, self.count, size_bytes)
        self.for_join = F.broadcast(self.rows) if self.is_small else self.rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Build a `MaterializedLookup` and return its join-ready DataFrame."""
    return MaterializedLookup(rows).for_join


def release_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written so far.

    Call this between jobs in a long-lived session. DataFrames backed by them become unreadable.
    """
    if run_folder_entry := _run_folders.pop(shared_folder(spark), None):
        _release_folder(*run_folder_entry)


def _get_run_folder(spark: SparkSession) -> str:
    """Return this run's scratch folder, which is deleted at exit if the JVM is still running."""
    checkpoint_dir = shared_folder(spark)
    if checkpoint_dir not in _run_folders:
        parent = Folder(spark, checkpoint_dir)
        name = f"run-{uuid.uuid4().hex}"
        parent.claim(name)
        atexit.register(
            _release_folder, *_run_folders.setdefault(checkpoint_dir, (parent, name))
        )
    parent, name = _run_folders[checkpoint_dir]
    return parent / name


def _release_folder(parent: Folder, name: str) -> None:
    with suppress(Py4JError, OSError):
        parent.release(name)
