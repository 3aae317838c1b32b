"""Exact percentiles for low-cardinality columns, such as prices or day counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return each group's distinct values with ``n_rows``, ``rows_so_far``, ``group_rows`` and any ``aggregates``.

    Rows are pre-aggregated by value, so the window's cost depends on a group's cardinality rather than its
    row count. ``value_col`` must not contain nulls.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("n_rows"), *aggregates)
    return counts.withColumns(
        {
            "rows_so_far": F.sum("n_rows").over(running_window),
            "group_rows": F.sum("n_rows").over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile: the value at rank ceil(n x percent / 100)."""
    return F.min(
        F.when(
            F.col("rows_so_far") * 100 >= F.col("group_rows") * percent,
            F.col(value_col),
        )
    )
