"""Generate all member pairs within each group. Callers should first filter the groups to limit the pair count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by
from smelthouse.operators.joins import Lookup, inner_join_lookup
from smelthouse.operators.skew import repartition_for_fanout
from smelthouse.storage.scratch import pin, materialize_with_aggregate

CHUNK_SIZE = 256


def generate_pairs(
    members: DataFrame, group_col: str, member_col: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return pairs ``a`` < ``b`` per ``group_col``, ignoring duplicates and nulls. The input is scanned twice.

    Groups larger than ``chunk_size`` are split into chunks of about that size. Each pair of chunks is exploded
    from its own row, so no single task has to hold a large group or generate all of its pairs.
    """
    group_sizes, max_size = materialize_with_aggregate(
        count_by(members, group_col).filter(F.col("n_rows") > 1), F.max("n_rows")
    )
    non_singletons = inner_join_lookup(members, Lookup.by(group_col, group_sizes))
    if (max_size or 0) <= chunk_size:
        return generate_small_group_pairs(non_singletons, group_col, member_col)

    chunk_id = F.pmod(
        F.xxhash64(member_col), F.ceil(F.col("n_rows") / chunk_size)
    ).alias("chunk")
    chunks = pin(
        non_singletons.groupBy(group_col, chunk_id).agg(
            F.collect_set(member_col).alias("members")
        )
    )
    return _pair_within_chunks(chunks, group_col).unionByName(
        _pair_across_chunks(chunks, group_col)
    )


def generate_small_group_pairs(
    members: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Generate pairs like :func:`generate_pairs`, for groups that the caller has verified fit in one chunk."""
    return _pair_within_chunks(
        members.groupBy(group_col).agg(F.collect_set(member_col).alias("members")),
        group_col,
    )


def _pair_within_chunks(chunks: DataFrame, group_col: str) -> DataFrame:
    exploded = chunks.select(
        group_col, "members", F.posexplode("members").alias("place", "member")
    )
    return _explode_pairs(
        exploded.withColumn("partners", F.slice("members", 1, F.col("place"))),
        group_col,
    )


def _pair_across_chunks(chunks: DataFrame, group_col: str) -> DataFrame:
    later_chunks = chunks.filter(F.col("chunk") > 0).toDF(
        group_col, "later_chunk", "partners"
    )
    replicated = later_chunks.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("later_chunk") - 1))
    )
    chunk_pairs = repartition_for_fanout(
        replicated.join(chunks, [group_col, "chunk"]), group_col, "chunk", "later_chunk"
    )
    return _explode_pairs(
        chunk_pairs.select(group_col, "partners", F.explode("members").alias("member")),
        group_col,
    )


def _explode_pairs(df: DataFrame, group_col: str) -> DataFrame:
    pairs = df.select(group_col, "member", F.explode("partners").alias("partner"))
    return pairs.select(
        group_col,
        F.least("member", "partner").alias("a"),
        F.greatest("member", "partner").alias("b"),
    )
