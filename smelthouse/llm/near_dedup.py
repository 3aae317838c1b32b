"""Near-duplicate detection using MinHash LSH, b-bit similarity estimates and verification on full shingle sets.

Identical texts are collapsed into one node. Nodes that share a band hash fall in the same bucket, and are linked
in two passes:

1. Each node is verified against one pivot: of the most central members of its buckets, the one with the highest
   estimated similarity. This connects a large cluster of near duplicates with one comparison per member.
2. In every bucket that still spans several components, all cross-component pairs are filtered by signature and
   the remaining candidates are verified. Large buckets are split into tiles, and members of the largest component
   are never compared with each other. Bucket sizes are not capped, and candidate pairs are never written or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.frames import count_by
from smelthouse.llm.meetings import (
    MEMBER_COLUMNS,
    verify_candidate_pairs,
    filter_candidate_members,
)
from smelthouse.llm.minhash import SKETCH_SCHEMA, MinHash
from smelthouse.llm.staging import shuffle_cleanup
from smelthouse.llm.texts import (
    map_texts,
    unique_column_name,
    text_digest,
    text_or_empty,
)
from smelthouse.operators.components import connected_components
from smelthouse.operators.joins import Lookup, enrich, inner_join_lookup
from smelthouse.storage.scratch import (
    pin,
    materialize_with_aggregate,
    release_materialized,
)

# Each side of a tile holds about TILE_TEXTS texts, or fewer if they exceed SHINGLES_PER_TEXT shingles.
TILE_TEXTS = 512
SHINGLES_PER_TEXT = 1024


def label_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and the row is kept if that is its own id.
    Null texts and texts without words match nothing. Matching uses only the text: duplicate rows get the same
    result, and a null id labels a component only if it has no other id. The similarity threshold is inclusive.
    Long texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    sketches, clusters = _sketches_and_groups(documents, minhash)
    labelled = enrich(
        sketches.select("doc_id", "n_shingles", "digest"), Lookup.by("digest", clusters)
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row with the smallest id per cluster, plus all rows without words. Preserves all columns."""
    _, clusters = _sketches_and_groups(documents, minhash)
    digest_col = unique_column_name(documents, "digest")
    rank_col = unique_column_name(documents, "place")
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    rank = F.row_number().over(
        Window.partitionBy(digest_col).orderBy(F.asc_nulls_last("doc_id"))
    )
    ranked = (
        documents.filter(has_words)
        .withColumn(digest_col, text_digest())
        .withColumn(rank_col, rank)
    )
    duplicates = clusters.filter(~F.col("wins")).select(
        F.col("digest").alias(digest_col)
    )
    deduped = (
        ranked.filter(F.col(rank_col) == 1)
        .join(duplicates, digest_col, "left_anti")
        .drop(digest_col, rank_col)
    )
    return deduped.union(documents.filter(~has_words))


def _sketches_and_groups(
    documents: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and the ``component_id`` and canonical flag (``wins``) of each digest with words."""
    texts = documents.select("doc_id", text_digest().alias("digest"), "text")
    with shuffle_cleanup(documents.sparkSession):
        sketches = pin(
            map_texts(texts, minhash.sketch, SKETCH_SCHEMA).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"), "node")
        )
        nodes = pin(
            sketches.filter(F.col("n_shingles") > 0)
            .withColumn("place", rank)
            .filter("place = 1")
            .drop("place")
        )
        components = _find_components(nodes, texts, minhash)
        labelled = _with_component(nodes.select("node", "digest", "doc_id"), components)
        canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
            "best"
        )
        canonical_docs = pin(labelled.groupBy("component").agg(canonical))
        is_canonical = (F.col("digest") == F.col("best.digest")).alias("wins")
        with_canonical = inner_join_lookup(
            labelled, Lookup.by("component", canonical_docs)
        )
        clusters = pin(
            with_canonical.select(
                "digest", F.col("best.doc_id").alias("component_id"), is_canonical
            )
        )
    release_materialized(nodes, canonical_docs)
    return sketches, clusters


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    weight = F.greatest(F.col("n_shingles") / SHINGLES_PER_TEXT, F.lit(1.0)).alias(
        "weight"
    )
    banded = nodes.select("node", weight, F.posexplode("bands").alias("band", "bucket"))
    shared_buckets = pin(count_by(banded, "bucket").filter(F.col("n_rows") > 1))
    members = pin(inner_join_lookup(banded, Lookup.by("bucket", shared_buckets)))
    centrality = members.groupBy("node").agg(F.sum("n_rows").alias("company"))
    candidates = pin(
        nodes.join(centrality, "node").join(
            texts.drop("doc_id").dropDuplicates(["digest"]), "digest"
        )
    )

    def join_node_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
        return inner_join_lookup(
            df,
            Lookup.by(
                "node", candidates.select("node", "signature", "bands", *extra_cols)
            ),
        )

    pivot_pairs = pin(_pair_with_pivots(members, candidates, minhash))
    components = connected_components(
        verify_candidate_pairs(join_node_columns(pivot_pairs, "text"), minhash)
    )
    tiled = join_node_columns(_assign_to_tiles(_with_component(members, components)))
    filtered = pin(filter_candidate_members(tiled, minhash))
    edges, n_edges = materialize_with_aggregate(
        verify_candidate_pairs(join_node_columns(filtered, "text"), minhash),
        F.count("*"),
    )
    release_materialized(shared_buckets, members, candidates, pivot_pairs, filtered)
    return (
        connected_components(components.toDF("high", "low").union(edges))
        if n_edges
        else components
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _pair_with_pivots(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build a two-member comparison group for each node whose most similar pivot passes the signature filter.

    A bucket's pivot is the member whose buckets have the largest total size.
    """
    scored = members.join(candidates.select("node", "company"), "node")
    pivots = pin(
        scored.groupBy("bucket").agg(
            F.max_by("node", F.struct("company", -F.col("node"))).alias("leader")
        )
    )
    non_pivots = inner_join_lookup(members, Lookup.by("bucket", pivots)).filter(
        F.col("node") != F.col("leader")
    )
    pairs = pin(
        non_pivots.select("node", "leader")
        .distinct()
        .join(candidates.select("node", "signature"), "node")
    )
    pivot_signatures = candidates.select(
        F.col("node").alias("leader"), F.col("signature").alias("other")
    )
    estimated = inner_join_lookup(
        pairs, Lookup.by("leader", pivot_signatures)
    ).withColumn("estimate", minhash.estimate(F.col("signature"), F.col("other")))
    best = estimated.groupBy(F.col("node").alias("bucket")).agg(
        F.max(F.struct("estimate", "leader")).alias("best")
    )
    pair_members = best.filter(
        F.col("best.estimate") >= minhash.least_plausible
    ).select("bucket", F.explode(F.array("bucket", "best.leader")).alias("node"))
    defaults = {
        "tile": F.lit(0),
        "guest": F.lit(False),
        "band": F.lit(0),
        "component": F.col("node"),
    }
    return pair_members.withColumns(defaults).select(*MEMBER_COLUMNS)


def _assign_to_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles that cover every cross-component pair in each bucket.

    A bucket is hash-partitioned into chunks: first ``n_open`` chunks for members outside its largest component,
    then the chunks of that component. Each of the first ``n_open`` chunks is paired with itself and with every
    later chunk. A small bucket is a single chunk paired with itself.
    """
    component_loads = members.groupBy("bucket", "component").agg(
        (F.sum("weight") / TILE_TEXTS).alias("load")
    )
    is_small = F.sum("load") <= 1
    n_open = F.ceil(F.sum("load") - F.max("load"))
    buckets = component_loads.groupBy("bucket").agg(
        F.count("*").alias("n_components"),
        F.when(~is_small, F.max_by("component", "load")).alias("main"),
        n_open.alias("n_open"),
        F.when(is_small, 0).otherwise(F.ceil(F.max("load"))).alias("n_settled"),
    )
    unresolved = inner_join_lookup(
        members, Lookup.by("bucket", pin(buckets.filter(F.col("n_components") > 1)))
    )

    node_hash = F.xxhash64("node")
    n_open = F.col("n_open")
    n_chunks = F.col("n_open") + F.col("n_settled")
    in_largest = F.col("component") == F.col("main")
    chunk = F.when(
        in_largest, n_open + F.pmod(node_hash, F.col("n_settled"))
    ).otherwise(F.pmod(node_hash, n_open))
    last_partner = F.when(chunk < n_open, n_chunks).otherwise(n_open) - 1
    paired = unresolved.select(
        "*",
        chunk.alias("chunk"),
        F.explode(F.sequence(F.lit(0), last_partner)).alias("partner"),
    )
    tile = F.least("chunk", "partner") * n_chunks + F.greatest("chunk", "partner")
    return paired.withColumns(
        {"tile": tile, "guest": F.col("chunk") > F.col("partner")}
    ).select(*MEMBER_COLUMNS)
