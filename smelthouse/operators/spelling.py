"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons.

A wildcard pattern replaces one character of a string with a wildcard, or inserts one. Two strings are within
edit distance 1 if and only if they share a pattern, so grouping by pattern gives exact results. Each character
generates two patterns, so a cheaper prefilter runs first: a single edit leaves two of a string's three segments
intact, so patterns are only needed for strings that share two segments with a different string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.operators.joins import Lookup, inner_join_lookup
from smelthouse.operators.skew import repartition_for_fanout
from smelthouse.storage.scratch import pin

_NUM_SEGMENTS = 3


def one_edit_groups(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Emit each row once per match ``group``. The input must not contain nulls and is scanned three times.

    Two rows share a group if and only if they have the same blocking key (``block_col``) and their strings are
    equal or differ by one insertion, deletion or substitution.
    """
    signatures = _with_segment_signatures(df, block_col, text_col)
    text_hash = F.xxhash64(text_col)
    collisions = signatures.groupBy("_outline").agg(
        (F.min(text_hash) < F.max(text_hash)).alias("_contested")
    )
    candidates = inner_join_lookup(
        signatures, Lookup.by("_outline", pin(collisions.filter("_contested")))
    )

    position = F.col("_place")
    wildcard_width = F.col("_covered")
    pattern = F.concat(
        F.left(text_col, position), F.substr(text_col, position + wildcard_width + 1)
    )
    fuzzy_groups = (
        repartition_for_fanout(candidates.select(*df.columns).distinct(), *df.columns)
        .withColumn("_covered", F.explode(F.lit([0, 1])))
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .filter(position + wildcard_width <= F.length(text_col))
        .select(*df.columns, _group_key(block_col, position, pattern))
    )
    return fuzzy_groups.unionByName(
        df.select("*", _group_key(block_col, F.lit(-1), F.col(text_col)))
    )


def _with_segment_signatures(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Emit a hash of each string per omitted segment, using segment boundaries for both length and length - 1."""
    length = F.col("_length")
    segment = F.col("_segment")
    prefix = F.left(text_col, F.floor(length * segment / _NUM_SEGMENTS))
    suffix = F.right(text_col, length - F.floor(length * (segment + 1) / _NUM_SEGMENTS))
    return (
        df.withColumn(
            "_length", F.explode(F.array(F.length(text_col), F.length(text_col) - 1))
        )
        .withColumn("_segment", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .select(
            *df.columns,
            F.xxhash64(block_col, length, segment, prefix, suffix).alias("_outline"),
        )
    )


def _group_key(block_col: str, position: Column, pattern: Column) -> Column:
    block_key = F.col(block_col).cast("string")
    return F.concat_ws("|", F.length(block_key), block_key, position, pattern).alias(
        "group"
    )
