"""Operators for versioned records: deduplication, end dating and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.operators.joins import Lookup, enrich
from smelthouse.operators.skew import partition_salt
from smelthouse.storage.scratch import materialize_with_aggregate


def latest_first_sort_key(date_col: str) -> Column:
    """Return an ascending sort key that puts the latest date first and nulls last."""
    return F.coalesce(-F.unix_date(date_col), F.lit(2**31 - 1))


def get_latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the latest row per key by ``date_col``. Rows with a null key are dropped.

    Null dates rank last. Ties are broken by the remaining columns in schema order, ascending with nulls
    first. Using an aggregate lets each task reduce a hot key to one row before the shuffle, and a query
    that selects only the keys costs no more than a ``distinct``.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = F.struct(latest_first_sort_key(date_col).alias("_age"), *value_cols)
    latest = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("_winner"))
    )
    return latest.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for exactly one row per key: the first by ``order_by``, or one of its duplicates.

    Rows are ranked within salt buckets first, so only each bucket's top row reaches the final ranking for its key.
    """
    salted_window = Window.partitionBy(*keys, "_heat").orderBy(*order_by)
    is_first = F.row_number().over(salted_window) == 1
    return (
        df.withColumn("_heat", partition_salt(df.sparkSession))
        .withColumn("_heat", F.when(~is_first, F.col("_heat")))
        .withColumn(flag_col, F.isnull("_heat") & is_first)
        .drop("_heat")
    )


def derive_end_dates(
    df: DataFrame,
    key: Column,
    start_col: str,
    tiebreakers: Sequence[Column | str],
    end_col: str,
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or null for its last version.

    Versions are ordered by ``start_col`` and then ``tiebreakers``, nulls first. Null keys form a single group.

    A version superseded on its start date ends the day before, regardless of which row supersedes it, so it
    can be resolved within its salt bucket. Only the last version per day and bucket reaches the unsalted
    window, whose size therefore scales with the number of distinct dates rather than the key's row count.
    """
    order_by = [start_col, *tiebreakers]
    day_window = Window.partitionBy("_key", "_day", "_piece").orderBy(*order_by)
    key_window = Window.partitionBy(
        "_key", F.when(F.col("_followed"), F.col("_piece"))
    ).orderBy(*order_by)
    next_start = F.when(F.col("_followed"), F.col("_day")).otherwise(
        F.lead("_day").over(key_window)
    )
    return (
        df.withColumns(
            {
                "_key": key,
                "_day": F.col(start_col).cast("date"),
                "_piece": partition_salt(df.sparkSession),
            }
        )
        .withColumn("_followed", F.lead("_piece").over(day_window).isNotNull())
        .withColumn(end_col, F.date_sub(next_start, 1))
        .drop("_key", "_day", "_piece", "_followed")
    )


def get_current_versions(versions: DataFrame, end_col: str) -> DataFrame:
    """Return the versions with no end date."""
    return versions.filter(F.isnull(end_col))


def enrich_as_of(
    df: DataFrame, lookup: Lookup, date_col: str, start_col: str
) -> DataFrame:
    """As-of join each row to the version with the latest ``start_col`` on or before its ``date_col``.

    Each input row appears exactly once. Ties on start date resolve to the version with the largest column values.
    A key's versions are deduplicated to one per day, which bounds their number, and collected into a sorted array
    for binary search. A range join would compare every row of a hot key with every one of its versions.
    """
    valid_versions = lookup.table.filter(
        F.isnotnull(start_col) & lookup.table_key.isNotNull()
    )
    daily_versions = valid_versions.groupBy(
        lookup.table_key.alias("_key"), F.col(start_col).alias("start")
    ).agg(F.max(F.struct(*lookup.columns)).alias("version"))
    timelines, max_versions = materialize_with_aggregate(
        daily_versions.groupBy("_key").agg(
            F.sort_array(F.collect_list(F.struct("start", "version"))).alias(
                "_timeline"
            )
        ),
        F.max(F.size("_timeline")),
    )
    joined = enrich(
        df, Lookup(timelines, lookup.key, F.col("_key"), ["_timeline"], unique=True)
    )

    # Binary search, one bit at a time, for the index of the last version starting on or before the row's date.
    joined = joined.withColumn("_place", F.lit(-1))
    for bit in reversed(range((max_versions or 0).bit_length())):
        candidate_index = F.col("_place") + 2**bit
        has_started = F.get("_timeline", candidate_index)["start"] <= F.col(date_col)
        joined = joined.withColumn(
            "_place", F.when(has_started, candidate_index).otherwise(F.col("_place"))
        )
    return joined.withColumn("_valid", F.get("_timeline", "_place")).select(
        *df.columns, "_valid.version.*"
    )
