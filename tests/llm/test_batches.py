import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    limit_arrow_batch_size,
)


def test_limits_batch_size_without_splitting_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    def get_batch_sizes(num_rows: int, text_length: int) -> list[int]:
        df = session.range(num_rows, numPartitions=1).select(
            F.repeat(F.lit("x"), text_length)
        )
        return [
            size
            for size, in df.toDF("text")
            .mapInArrow(measure_batches, "bytes long")
            .collect()
        ]

    session = spark.newSession()
    limit_arrow_batch_size(session)
    batch_sizes = get_batch_sizes(1000, 10_000)
    assert sum(batch_sizes) == 10_000_000 and max(batch_sizes) <= BATCH_BYTES + 10_000
    assert get_batch_sizes(2, 3 * BATCH_BYTES) == [3 * BATCH_BYTES] * 2


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "12345")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "12345"
