"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SALTS = 64
# A key is hot if it has at least this many rows and also fills this fraction of an average shuffle partition.
HOT_KEY_ROWS = 10_000
HOT_KEY_LOAD = 0.25
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01

# Maps each hot key to its number of salt buckets.
SaltCounts = dict[Any, int]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, so AQE does not coalesce the small input."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a hot key: at least one per shuffle partition."""
    return max(MIN_SALTS, get_shuffle_partitions(spark))


def partition_salt(spark: SparkSession) -> Column:
    """Return a salt below :func:`salt_count` that preserves a hot key's distribution across input partitions.

    The salt is derived from the partition id. Unlike a random salt, it is stable across task retries.
    Unlike a row hash, it separates duplicate rows and does not require reading any columns.
    """
    return F.spark_partition_id() % salt_count(spark)


def deduplicate_locally(rows: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch (a few thousand rows), without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a row would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def hot_keys(rows: DataFrame, key: Column) -> SaltCounts:
    """Detect non-null hot keys from a sample and allocate salt buckets in proportion to their frequency.

    The result is only used for load balancing. Misclassifying a key affects performance, never correctness.
    """
    spark = rows.sparkSession
    sample = (
        rows.select(key.alias("key")).sample(fraction=SAMPLE_FRACTION, seed=0).dropna()
    )
    candidates = (
        sample.rollup("key")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    )
    counts = dict(
        candidates.orderBy(F.desc("count"), "key")
        .limit(min(MAX_HOT_KEYS, salt_count(spark)) + 1)
        .collect()
    )
    n_sampled = counts.pop(None, 0)
    return _allocate_salts(spark, counts, n_sampled)


def hot_keys_from_counts(key_counts: DataFrame, n_rows: int) -> SaltCounts:
    """Like :func:`hot_keys`, but using a precomputed ``count`` per non-null ``key`` and their total, ``n_rows``."""
    spark = key_counts.sparkSession
    candidates = key_counts.filter(F.col("count") >= HOT_KEY_ROWS).orderBy(
        F.desc("count"), "key"
    )
    return _allocate_salts(
        spark,
        dict(candidates.limit(min(MAX_HOT_KEYS, salt_count(spark))).collect()),
        n_rows,
    )


def _allocate_salts(
    spark: SparkSession, counts: dict[Any, int], n_rows: int
) -> SaltCounts:
    return {
        value: min(math.ceil(4 * salt_count(spark) * count / n_rows), salt_count(spark))
        for value, count in counts.items()
        if count >= HOT_KEY_LOAD * n_rows / get_shuffle_partitions(spark)
    }


def get_most_frequent_keys(rows: DataFrame, key: Column) -> list[Any]:
    """Return the most frequent non-null keys, up to the hot key limit. With more, hashing spreads the load."""
    counts = (
        rows.groupBy(key.alias("key")).count().dropna().orderBy(F.desc("count"), "key")
    )
    return [
        row.key
        for row in counts.limit(
            min(MAX_HOT_KEYS, salt_count(rows.sparkSession))
        ).collect()
    ]
