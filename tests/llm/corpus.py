"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, make_table_from_tuples, get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\u00a0",
    "a\x00b \ufeff🍇 İß e\u0301",
    "12 + 34",
]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = """
    row key size count rank order place origin node shard slot kept digest spans clean score
    lang_pred words lines cut epoch epochs target length offset _range _group _salt component
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_table_from_tuples(spark, schema, " ".join(schema.names), *rows)


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a DataFrame of `texts` with IDs from 0, followed by `extra_rows` of (doc_id, text)."""
    return make_df(spark, "doc_id long, text string", [*enumerate(texts), *extra_rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(F.lit(f"own {name}").alias(name) for name in extra_columns))


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    return parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, **tables: DataFrame) -> None:
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table.toArrow())
    expected = connection.execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def uses_python_worker(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_query_plan(df, "simple")))
