"""Tests for joins and writes that avoid shuffling or sorting most of a large table."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from smelthouse.operators.joins import Lookup, enrich_sparingly
from smelthouse.storage.scratch import pin
from smelthouse.storage.sizes import estimate_size_bytes, fits_broadcast
from smelthouse.storage.splits import partition_by_year
from tests.support import to_multiset, explain_plan, settings


def test_frequent_keys_skip_shuffle_without_losing_rows(spark):
    # About 90% of rows use one of 50 keys. Some keys are null or unmatched, and some are duplicated in the lookup table.
    key_expr = "CASE WHEN id % 97 = 0 THEN NULL WHEN id % 10 = 0 THEN id ELSE id % 50 - 2 END AS item"
    df = pin(spark.range(12_000).selectExpr("id", key_expr))
    lookup_df = pin(
        spark.range(10_020, numPartitions=1).selectExpr(
            "id % 10000 AS item", "md5(string(id)) AS name"
        )
    )
    lookup = Lookup.by("item", lookup_df, unique=False)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_bytes(lookup_df) // 7
            )
        },
    ):
        frequent_lookup = lookup.most_used(df)
        joined_df = enrich_sparingly(df, lookup)
        assert fits_broadcast(frequent_lookup.entries)
        assert (
            df.join(
                frequent_lookup.table,
                frequent_lookup.key == frequent_lookup.table_key,
                "left_anti",
            ).count()
            < 2_000
        )
        assert "ShuffledHashJoin" in explain_plan(
            joined_df
        ) and "Sort" not in explain_plan(joined_df)
        assert to_multiset(joined_df.select("item", "id", "name")) == to_multiset(
            df.join(lookup_df, "item", "left")
        )


def test_partitioned_write_keeps_all_years_and_leaves_max_concurrent_writers_unchanged(
    spark, folder
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def capture_conf_and_write(writer, path, **options):
        writer_limits.append(spark.conf.get(conf_key))
        original_write(writer, path, **options)

    year = (F.col("id") % 32 + 1990).cast("int")
    df = spark.range(200, numPartitions=1).withColumn(
        "day", F.make_date(year, F.lit(1), F.lit(1))
    )
    with mock.patch.object(DataFrameWriter, "parquet", capture_conf_and_write):
        partitions = partition_by_year("day").write(df, folder / "years")
    # Changing this setting even briefly would break the partitioned writes of other threads.
    assert (writer_limits, spark.conf.get(conf_key), len(partitions)) == (
        ["0"],
        "0",
        32,
    )
    assert to_multiset(
        spark.read.parquet(*[partition.path for partition in partitions.values()])
    ) == to_multiset(df)
