"""Global row numbers and running totals, without moving the data to a single partition.

The table is range-partitioned, sorted and materialized once, with each row's partition id and index within the
partition. Per-partition subtotals then give each partition's starting offset. Materializing is required: range
boundaries come from a sample, so recomputing the table could partition it differently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.functions.money import total
from smelthouse.operators.skew import partition_salt
from smelthouse.storage.scratch import pin

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prepend a bigint column ``output_col`` with consecutive row numbers 1..N, ordered by ``order_by``."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    return partitioned.select(
        _global_row_number(partition_sizes).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``position`` 1..N by ``order_by``, plus the ``running_total`` and ``grand_total`` of an integer column."""
    partitioned = _range_partition_and_sort(df, order_by)
    subtotals = (
        partitioned.groupBy("_range").agg(F.count("*"), total(value_col)).collect()
    )
    partition_sizes = {partition_id: size for partition_id, size, _ in subtotals}
    sums = {partition_id: amount for partition_id, _, amount in subtotals}
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        _global_row_number(partition_sizes).alias("position"),
        (
            _partition_offset(sums)
            + F.coalesce(F.sum(value_col).over(window), F.lit(0))
        ).alias("running_total"),
        F.lit(sum(sums.values())).cast("bigint").alias("grand_total"),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Use the salt as the last sort key so that a large group of ties can be split across partitions.
    ordered = df.withColumn("_salt", partition_salt(df.sparkSession)).orderBy(
        *order_by, "_salt"
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return pin(
        ordered.select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            row_index.alias("_place"),
        )
    )


def _global_row_number(partition_sizes: Mapping[int, int]) -> Column:
    return _partition_offset(partition_sizes) + F.col("_place") + 1


def _partition_offset(subtotals: Mapping[int, int]) -> Column:
    """Sum the subtotals of all partitions preceding the row's partition."""
    ordered_subtotals = (
        subtotals.get(partition_id, 0)
        for partition_id in range(max(subtotals, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_subtotals, initial=0)
    )
    return F.get(F.expr(f"array({offsets})"), F.col("_range"))
