"""A persisted table kept up to date by a streaming aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import configured
from tallyhouse.sources.tables import KeyedTable


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger of `every` (e.g. "1 minute"), or `availableNow` if None."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class StreamingTable:
    """Upserts the changed rows from each micro-batch of `updates` into `<root>/table` by `key`.

    Offsets and state are stored in `<root>/checkpoint`. A micro-batch replayed after a restart
    yields the same rows and the upsert is idempotent, so no data is lost or double-counted.
    `settings` are Spark configuration overrides that apply only to this stream.
    """

    def __init__(
        self,
        updates: DataFrame,
        root: str,
        key: Sequence[str],
        settings: Mapping[str, str],
    ):
        self.updates = updates
        self.root = root
        self.settings = settings
        self.table = KeyedTable(
            updates.sparkSession, f"{root}/table", updates.schema, key
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        # A streaming query copies the session configuration when it starts.
        with configured(self.updates.sparkSession, self.settings):
            return (
                with_trigger(self.updates.writeStream, every)
                .outputMode("update")
                .foreachBatch(lambda batch_df, _: self.table.upsert(batch_df))
                .start(checkpointLocation=f"{self.root}/checkpoint")
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the updated table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read()
