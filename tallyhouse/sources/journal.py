"""Append-only tables for job metadata."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import create_local_df


class JsonLinesLog:
    """An append-only log stored as a folder of JSON Lines files.

    Appending runs no Spark job, so failures can still be logged after the executors are lost.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, root)

    def append(self, *records: Mapping) -> None:
        """Append the records atomically. Dates and times are serialized in ISO 8601 format."""
        lines = (
            json.dumps(record, default=lambda value: value.isoformat())
            for record in records
        )
        self._folder.write_text(f"{uuid.uuid4().hex}.json", "\n".join(lines))

    def read(self) -> DataFrame:
        """Read all records from this log and any logs in its subfolders."""
        if not self._folder.has("."):
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.json(self._folder.path, mode="FAILFAST", recursiveFileLookup=True)
