"""Skew-aware exact deduplication that avoids shuffling the most frequent texts, using only built-in Spark functions.

A Misra-Gries summary finds a bounded set of candidate heavy-hitter digests. Their exact counts and surviving IDs
are computed and broadcast, so their rows are resolved map-side. All other rows are shuffled by digest, and the
summary guarantees that none of those digests accounts for a large fraction of the table.

Texts are compared by SHA-256 digest, with null treated as an empty string. Each duplicate group keeps the row with
the largest ``doc_id``; null IDs rank lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.llm.texts import unique_column_name, text_digest
from smelthouse.storage.scratch import pin, materialize_with_aggregate

DEFAULT_NUM_COUNTERS = 1024
MERGE_FAN_IN = 256


def label_exact_duplicates(
    documents: DataFrame, n_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Duplicate rows all count towards the group size, and all are marked as kept if they have the surviving ID.
    Long texts are hashed in full, other columns are ignored, and empty input produces an empty result.
    """
    digests_df, heavy_hitters_df = _digests_and_heavy_hitters(documents, n_counters)
    frequent_df = digests_df.join(F.broadcast(heavy_hitters_df), "digest")
    infrequent_df = digests_df.join(
        F.broadcast(heavy_hitters_df), "digest", "left_anti"
    )
    labelled_df = frequent_df.unionByName(
        infrequent_df.join(_winners(infrequent_df), "digest")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return labelled_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, n_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return one row per distinct text, preserving all columns. Ties on the largest ID are broken arbitrarily."""
    _, heavy_hitters_df = _digests_and_heavy_hitters(documents, n_counters)
    digest_col, keep_id_col, rank_col = (
        unique_column_name(documents, name) for name in ("digest", "keep_id", "place")
    )
    lookup_df = F.broadcast(
        heavy_hitters_df.select(
            F.col("digest").alias(digest_col), F.col("keep_id").alias(keep_id_col)
        )
    )
    joined_df = documents.withColumn(digest_col, text_digest()).join(
        lookup_df, digest_col, "left"
    )
    candidates_df = joined_df.filter(
        F.isnull(keep_id_col) | (F.col("doc_id") == F.col(keep_id_col))
    )
    ranked_df = candidates_df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(digest_col).orderBy(F.desc("doc_id"))),
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(
        digest_col, keep_id_col, rank_col
    )


def misra_gries(items: DataFrame, n_blocks: int, n_counters: int) -> DataFrame:
    """Return up to ``n_counters`` ``digest`` values, each with a lower bound ``n`` on its count.

    Includes every value found in more than ``1 / (n_counters + 1)`` of the rows. Each zero-based ``block`` is
    summarised independently, and the summaries are merged in a tree (Agarwal et al., "Mergeable Summaries", 2012).
    """
    summaries_df = _merge_and_prune_counters(
        items.select("block", "digest", F.lit(1).alias("n")), n_counters
    )
    while n_blocks > 1:
        summaries_df = _merge_and_prune_counters(
            summaries_df.withColumn("block", F.floor(F.col("block") / MERGE_FAN_IN)),
            n_counters,
        )
        n_blocks = -(-n_blocks // MERGE_FAN_IN)
    return summaries_df.drop("block")


def _merge_and_prune_counters(counts_df: DataFrame, n_counters: int) -> DataFrame:
    """Sum each block's counters, then decrement them all until at most ``n_counters`` remain positive."""
    block_window = Window.partitionBy("block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.nth_value("n", n_counters + 1).over(block_window.orderBy(F.desc("n")))
    summed_df = counts_df.groupBy("block", "digest").agg(F.sum("n").alias("n"))
    return summed_df.withColumn(
        "n", F.col("n") - F.coalesce(decrement, F.lit(0))
    ).filter(F.col("n") > 0)


def _digests_and_heavy_hitters(
    documents: DataFrame, n_counters: int
) -> tuple[DataFrame, DataFrame]:
    hashed_df = documents.select(
        "doc_id", text_digest().alias("digest"), F.spark_partition_id().alias("block")
    )
    digests_df, max_block_id = materialize_with_aggregate(hashed_df, F.max("block"))
    candidates_df = misra_gries(digests_df, (max_block_id or 0) + 1, n_counters)
    heavy_hitters_df = _winners(
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
    ).filter(F.col("group_size") > 1)
    return digests_df.drop("block"), pin(heavy_hitters_df)


def _winners(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
