"""Streaming results match batch results regardless of arrival order, batch size or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as parquet
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.feeds import validate_lines, parse_valid_lines
from tallyhouse.queries.specs import render_spec_sql
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input, stream_input
from tallyhouse.streaming import jobs
from tallyhouse.streaming.ingest import FeedIngest
from tests.support import assert_matches_sql, assert_same_rows

NUM_BATCHES = 3


def write_input_batches(
    source_dir: str, table_name: str, input_dir: Path, *batch_ids: int
) -> None:
    """Randomly split a table into batches and write the selected ones to the input directory."""
    source_table = parquet.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(len(source_table)), len(source_table)
    )
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    for batch_id in batch_ids:
        parquet.write_table(
            source_table.take(shuffled_indices[batch_id::NUM_BATCHES]),
            input_dir / "unfinished",
        )
        (input_dir / "unfinished").rename(table_dir / f"{batch_id}.parquet")


def test_feed_lines_are_ingested_exactly_once_across_restarts(
    spark, tiny, tmp_path, monkeypatch
):
    bronze_dir = str(tmp_path / "bronze")
    original_rename = Folder.rename

    def fail_on_orders_rename(folder, old, new):
        if "order_details" in folder.path:
            raise InterruptedError("made-up stop between two tables")
        original_rename(folder, old, new)

    write_input_batches(tiny, "feed_lines", tmp_path, 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "rename", fail_on_orders_rename)
        FeedIngest(
            stream_input(spark, str(tmp_path), "feed_lines", 1), bronze_dir
        ).catch_up()

    for batch_ids in ([1, 2], []):
        write_input_batches(tiny, "feed_lines", tmp_path, *batch_ids)
        ingest = FeedIngest(
            stream_input(spark, str(tmp_path), "feed_lines", 1), bronze_dir
        )
        ingest.catch_up()

    assert_matches_sql(ingest.outcomes(), render_spec_sql("stream_feed_ingest"), tiny)
    expected_df = parse_valid_lines(
        validate_lines(read_input(spark, tiny, "feed_lines")), "order_details"
    )
    assert_same_rows(
        read_input(spark, bronze_dir, "order_details").collect(), expected_df.collect()
    )


def test_running_stream_processes_new_files_without_leaking_session_config(
    spark, tiny, tmp_path
):
    write_input_batches(tiny, "email_campaigns", tmp_path, 0)
    stream_df = stream_input(spark, str(tmp_path), "email_campaigns")
    job = jobs.live_campaigns(stream_df, str(tmp_path / "job"))
    job.table.compact_after = 1
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert all(
            spark.conf.get(key, None) is None for key in jobs.UNBOUNDED_STATE_CONF
        )
        for batch_id in (1, 2):
            write_input_batches(tiny, "email_campaigns", tmp_path, batch_id)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), render_spec_sql("stream_campaign_upsert"), tiny)
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()
