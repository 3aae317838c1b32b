"""Top-N selection and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.frames import count_by

_RANDOM_BITS = 52


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first ``size`` rows per group by ``order_by``, with a 1-based rank in ``rank_col`` if given.

    Spark optimises this filter into a group limit on both sides of the shuffle, so each task emits at most
    ``size`` rows per group, even for skewed groups.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= size).drop("_rank")


def sample_from_files(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Like :func:`stratified_sample`, but for rows read directly from Parquet, avoiding a full shuffle.

    The file name and row index distinguish duplicates, so each task can sample ``size`` rows per stratum locally.
    """
    metadata = rows.metadataColumn("_metadata")
    priority = F.xxhash64(
        F.lit(seed), metadata["file_name"], metadata["row_index"], *rows.columns
    )
    return top_n_per_group(
        rows.withColumn("_priority", priority), strata, ["_priority"], size
    ).drop("_priority")


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum, or all of its rows if it has fewer.

    Every row, including each duplicate, is equally likely to be selected. Rows are assigned exponentially
    distributed arrival times and the earliest are kept. The times are hashed from the row's values, so the
    sample is independent of input order and partitioning. Duplicates share a hash, so their arrival times are
    generated sequentially: with n duplicates remaining, the next inter-arrival time has rate n.
    """

    def draw_interarrival_time(duplicate_index: Column) -> Column:
        # xxhash64 skips nulls, so add null flags to distinguish rows with the same values in different columns.
        hash_inputs = [
            expr for name in rows.columns for expr in (F.isnull(name), F.col(name))
        ]
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), duplicate_index, *hash_inputs), 64 - _RANDOM_BITS
        )
        return -F.ln((random_bits + 0.5) / 2.0**_RANDOM_BITS) / (
            F.col("_copies") - duplicate_index
        )

    row_counts = count_by(rows, *rows.columns, name="_copies")
    candidates = top_n_per_group(
        row_counts, strata, [draw_interarrival_time(F.lit(0).cast("bigint"))], size
    )
    exploded = candidates.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(size)) - 1))
    )
    arrival = F.sum(draw_interarrival_time(F.col("_copy"))).over(
        Window.partitionBy(*rows.columns).orderBy("_copy")
    )
    return top_n_per_group(
        exploded.withColumn("_arrival", arrival), strata, ["_arrival"], size
    ).select(*rows.columns)
