"""Helpers for comparing results."""

from __future__ import annotations

import contextlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smelthouse.operators import skew
from smelthouse.plain_sql import plain_sql
from smelthouse.schemas import FEEDS
from smelthouse.sources.archive import ARCHIVE
from smelthouse.storage.locations import Location
from smelthouse.storage.scratch import CHECKPOINT_DIR_KEY

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Rows without their order but with their repeats, floats cut to twelve digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def create_duckdb_connection(
    data_dir: str, *statements: str
) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a folder's tables, and with the named plain SQL statements as further tables."""
    connection = duckdb.connect()
    for table in (*FEEDS, ARCHIVE):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    for name in statements:
        connection.sql(f"CREATE TABLE {name} AS {plain_sql(name)}")
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> int:
    """Compare a result with a plain SQL statement over the same tables, and return its number of rows."""
    expected = create_duckdb_connection(data_dir).sql(plain_sql(statement))
    types = [SPARK_TYPES.get(str(kind), str(kind).lower()) for kind in expected.types]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    rows = expected.fetchall()
    assert to_multiset(result) == to_multiset(rows)
    return len(rows)


def explain_plan(rows: DataFrame) -> str:
    # Not through ``explain``: standard output is shared by all threads, which would catch each other's plans.
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextlib.contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextlib.contextmanager
def plans_for_huge_tables(spark: SparkSession) -> Iterator[None]:
    """Make tiny tables take the paths of huge ones: no broadcasts, many partitions, and hot keys everywhere."""
    unmerged = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    hot = mock.patch.multiple(
        skew, SAMPLE_FRACTION=1.0, HOT_KEY_ROWS=3, HOT_KEY_LOAD=0, MIN_SALTS=16
    )
    with hot, settings(spark, unmerged):
        yield


def list_materialized_tables(spark: SparkSession) -> set[str]:
    """The names of the pinned tables that lie in the checkpoint folder now."""
    return set(Location(spark, spark.conf.get(CHECKPOINT_DIR_KEY)).names("*/pinned-*"))


def largest_partition_share(rows: DataFrame) -> float:
    """The share of all rows that the busiest task of the last stage produces."""
    sizes = Counter(
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()
