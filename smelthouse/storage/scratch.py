"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from smelthouse.frames import observe_metrics
from smelthouse.storage.locations import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """A fresh place under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _application_folder(spark, _get_checkpoint_root(spark)).fresh(prefix)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame that reads the result.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate size
    statistics. Unlike a checkpoint, the copy is columnar, so downstream steps benefit from column pruning.
    """
    spark = rows.sparkSession
    folder = _new_materialization_folder(spark)
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute ``aggregate`` in the same pass."""
    observed_df, observation = observe_metrics(rows, value=aggregate)
    return pin(observed_df), observation.get["value"]


def materialize_partitions(rows: DataFrame, partition_col: str) -> dict[str, DataFrame]:
    """Materialize ``rows`` in a single pass and return one DataFrame per value of ``partition_col``.

    The column must be non-null and low-cardinality, with path-safe values. Each result has accurate size
    statistics. The files are deleted by :func:`freeing_pins`, not by :func:`release_materialized`.
    """
    spark = rows.sparkSession
    schema = rows.drop(partition_col).schema
    folder = _new_materialization_folder(spark)
    rows.write.partitionBy(partition_col).parquet(folder.path)
    return {
        value: spark.read.schema(schema).parquet(partition.path)
        for value, partition in folder.partitions(partition_col).items()
    }


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`pin` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


@contextmanager
def freeing_pins() -> Iterator[None]:
    """Delete all data materialized inside the block on exit, even if the block raises.

    Intended for steps that write their output. DataFrames derived from that data must not be read afterwards.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate data that it materialized."""
    outer_context = copy_context()
    with freeing_pins():
        return outer_context.run(pin, step())


def _new_materialization_folder(spark: SparkSession) -> Location:
    folder = new_scratch_folder(spark, "pinned")
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smelthouse-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, root: str) -> Location:
    return Location(spark, root).make_temporary_folder("smelthouse")
