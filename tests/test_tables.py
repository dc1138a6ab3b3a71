import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import INT, build_schema
from tallyhouse.sources.scratch import (
    new_scratch_path,
    release_scratch,
    shared_folder,
    spill,
)
from tallyhouse.sources.tables import KeyedTable, Table
from tests.support import make_table_from_tuples, sort_rows, shown

SCHEMA = build_schema(key=INT, value=INT)


def create_key_value_df(spark, *rows):
    return make_table_from_tuples(spark, SCHEMA, "key value", *rows)


def list_directory_names(root: Path) -> list[str]:
    return sorted(entry.name for entry in root.iterdir())


def test_failed_or_rejected_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert shown(table.read()) == []
    assert table.replace(create_key_value_df(spark, (1, 1), (1, 1))) == 2
    initial_entries = list_directory_names(tmp_path)

    def reject_write(written_df):
        raise ValueError(f"{written_df.count()} is too few")

    fail_on_last_row = F.when(
        F.col("id") == 99, F.raise_error("made-up fault")
    ).otherwise(0)
    failing_df = spark.range(100, numPartitions=1).select("id", fail_on_last_row)
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(failing_df.toDF("key", "value"))
    with pytest.raises(ValueError, match="1 is too few"):
        table.replace(create_key_value_df(spark, (2, 2)), verify=reject_write)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        table.replace(create_key_value_df(spark, (2, 2)).drop("value"))

    assert shown(table.read()) == [(1, 1), (1, 1)]
    assert list_directory_names(tmp_path) == initial_entries


def test_read_ignores_uncommitted_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(create_key_value_df(spark, (1, 1)))
    create_key_value_df(spark, (9, 9)).write.parquet(
        str(tmp_path / "00000002-full-abandoned")
    )
    assert shown(table.read()) == [(1, 1)]

    table.replace(create_key_value_df(spark, (3, 3)))
    assert shown(table.read()) == [(3, 3)]
    assert [version.number for version in table.versions.superseded()] == [1, 2]


def test_upserts_match_in_memory_reference_model(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    rng = random.Random(5)
    keys = [None, *range(6)]
    expected_by_key = {}
    for step in range(9):
        rows = [(rng.choice(keys), step) for _ in range(4)]
        deleted_keys = rng.sample(keys, 2)
        table.upsert(
            create_key_value_df(spark, *rows),
            make_table_from_tuples(
                spark, build_schema(key=INT), "key", *zip(deleted_keys)
            ),
        )

        expected_by_key |= dict.fromkeys(deleted_keys, [])
        expected_by_key |= {
            key: [row for row in rows if row[0] == key] for key, _ in rows
        }
        assert shown(table.read()) == sort_rows(sum(expected_by_key.values(), []))
        assert len(table.versions.current()) <= 3


def test_small_deltas_are_compacted_without_rewriting_base_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.replace(spark.range(50_000).selectExpr("id AS key", "0 AS value"))
    [base_version] = table.versions.current()
    for step in range(1, 5):
        deleted_keys_df = create_key_value_df(spark, (step, None)).select("key")
        table.upsert(
            create_key_value_df(spark, (0, step), (10 + step, step)), deleted_keys_df
        )
    assert (
        table.versions.current()[0] == base_version
        and len(table.versions.current()) == 2
    )
    changed_df = table.read().filter("key < 5 OR value > 0")
    assert shown(changed_df) == [(0, 4), (11, 1), (12, 2), (13, 3), (14, 4)]


def test_compaction_deletes_only_versions_written_by_current_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
        create_key_value_df(spark, (0, 0))
    )
    (tmp_path / "notes").mkdir()
    initial_entries = set(list_directory_names(tmp_path))

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=1)
    for value in range(4):
        table.upsert(create_key_value_df(spark, (1, value)))
    assert shown(table.read()) == [(0, 0), (1, 3)]
    assert initial_entries < set(list_directory_names(tmp_path))
    assert len(list_directory_names(tmp_path)) == len(initial_entries) + 3


def test_scratch_paths_use_configured_checkpoint_directory(spark):
    first_path, second_path = (
        Path(new_scratch_path(spark, "x").removeprefix("file:")) for _ in range(2)
    )
    assert first_path != second_path and first_path.name.startswith("x-")
    assert (
        first_path.parent == second_path.parent
        and first_path.parent.name.startswith("run-")
    )
    assert first_path.parent.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_release_scratch_preserves_directories_of_other_jobs(spark, tmp_path):
    (tmp_path / "run-of-another-job").mkdir()
    with patch("tallyhouse.sources.scratch.shared_folder", return_value=str(tmp_path)):
        spill(create_key_value_df(spark, (1, 1)))
        assert len(list_directory_names(tmp_path)) == 2
        release_scratch(spark)
        assert list_directory_names(tmp_path) == ["run-of-another-job"]
        assert shown(spill(create_key_value_df(spark, (2, 2)))) == [(2, 2)]


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
