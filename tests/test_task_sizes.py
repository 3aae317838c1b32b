"""Tests that memory-intensive steps scale task count, rather than task size, with their input."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter

from smelthouse.models.queries import product_recommendations
from smelthouse.quality.queries import column_profile
from smelthouse.reports.queries import product_report
from smelthouse.sources.tables import read_raw_tables
from smelthouse.storage import tasks
from smelthouse.storage.sizes import estimate_size_bytes
from tests.support import to_multiset, explain_plan


@contextmanager
def needing_partitions(spark, data_dir: str, needed: int) -> Iterator[None]:
    """Patch the partition size so that the order lines require ``needed`` partitions.

    On exit, assert that the last write used at least that many shuffle partitions
    and that the session config is unchanged.
    """
    plans = []
    original_write = DataFrameWriter.parquet
    conf_before = spark.conf.getAll

    def capture_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    bytes_per_partition = (
        estimate_size_bytes(read_raw_tables(spark, data_dir).sales) // needed
    )
    with (
        mock.patch.object(tasks, "INPUT_BYTES_PER_PARTITION", bytes_per_partition),
        mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write),
    ):
        yield
    assert (
        min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z_]+", plans[-1])))
        >= needed
    )
    assert spark.conf.getAll == conf_before


def test_source_of_unknown_size_keeps_session_shuffle_partitions(spark):
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with tasks.limit_task_size(
        spark.createDataFrame([(1, 2)], "a int, b int").select("a")
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == default_partitions
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            tasks.TARGET_TASK_BYTES
        )


def test_recommendations_scale_partitions_with_input_size(spark, awkward_dir):
    with needing_partitions(spark, awkward_dir, 20):
        recommendations = product_recommendations(spark, awkward_dir)
    assert to_multiset(recommendations) == to_multiset(
        product_recommendations(spark, awkward_dir)
    )


def test_product_report_scales_partitions_with_input_size(spark, awkward_dir):
    with needing_partitions(spark, awkward_dir, 20):
        report = product_report(spark, awkward_dir)
    assert to_multiset(report) == to_multiset(product_report(spark, awkward_dir))


def test_column_profile_scales_partitions_with_input_size(spark, awkward_dir):
    with needing_partitions(spark, awkward_dir, 20):
        profile = column_profile(spark, awkward_dir)
    assert to_multiset(profile) == to_multiset(column_profile(spark, awkward_dir))
