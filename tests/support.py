"""Helpers for building small tables and comparing results."""

import io
import json
import math
import re
from collections.abc import Callable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.queries.settings import SALT_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.inputs import create_local_df
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.scratch import BROADCAST_ROWS_SETTING

NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}

# A synthetic delivery with one small file per feed. The last bank row is intentionally corrupt.
_DELIVERY_FILES = {
    "bank_transactions.csv": [
        "2024-05-01,CREDIT,ELECTRONIC DEPOSIT BANKCARD 1,,10.005",
        "2024-05-01,CREDIT,ELECTRONIC DEPOSIT SQUARE INC,till,20",
        "2024-05-01,CREDIT,DEPOSIT,,500",
        "2024-02-30,CREDIT,DEPOSIT,,1",
    ],
    "order_details.csv": [
        "1,7,1990-01-01,Zoë,1,10,Quill,zq@example.com,2024-05-01,Ely,XA,02134,,11,1,10,0,10,red-1",
    ]
    * 2,
    "email_campaigns.csv": [
        "c1,Title,Subject,All,2024-05-01 09:00:00,Wednesday" + ",1" * 16
    ],
    "facebook_data.csv": ["2024-05-01,1,2,3,4,5"],
    "instagram_data.csv": ["2024-05-01,10,,30,40,50"],
    "special_events_calendar.csv": ['5/1/2024,5/2/2024,"Jam, Jazz"'],
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a small local session in a DST time zone, to verify that results do not depend on it."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        SALT_SETTING: "made-up salt of the session",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    spark = build_session("local[4]", conf)
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def write_delivery(landing_dir: Path, without: str | None = None) -> None:
    for name, lines in _DELIVERY_FILES.items():
        if name != without:
            (landing_dir / name).write_bytes(
                "\r\n".join(["a,b,c", *lines, ""]).encode()
            )


def coerce_record(record: Mapping, schema: StructType) -> dict:
    """Convert strings and numbers in a record to the schema's date, timestamp and decimal types."""
    parsers = {name: _PARSERS.get(schema[name].dataType.typeName()) for name in record}
    return {
        name: (
            parsers[name](str(value)) if parsers[name] and value is not None else value
        )
        for name, value in record.items()
    }


def table(
    spark: SparkSession, name_or_schema: str | StructType, *records: Mapping
) -> DataFrame:
    """Create a DataFrame for a named input table or an explicit schema. Omitted columns are null."""
    schema = (
        INPUT_SCHEMAS[name_or_schema]
        if isinstance(name_or_schema, str)
        else name_or_schema
    )
    return create_local_df(
        spark, [coerce_record(record, schema) for record in records], schema
    )


def make_table_from_tuples(
    spark: SparkSession, name_or_schema: str | StructType, columns: str, *rows: tuple
) -> DataFrame:
    """Create a DataFrame like `table`, from tuples matching the space-separated `columns`."""
    return table(
        spark,
        name_or_schema,
        *(dict(zip(columns.split(), row, strict=True)) for row in rows),
    )


def shown(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect sorted rows, with dates and decimals as strings to keep expected values readable."""

    def format_value(value: object) -> object:
        return str(value) if isinstance(value, date | Decimal) else value

    return sort_rows(
        tuple(map(format_value, row)) for row in df.select(*columns.split()).collect()
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert all(map(_values_match, got, wanted)), f"{got} should be {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and count the rows its tasks read from files, using a temporary event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def assert_no_cross_join(df: DataFrame) -> None:
    assert not re.search("Cartesian|NestedLoop", get_query_plan(df, "simple"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
