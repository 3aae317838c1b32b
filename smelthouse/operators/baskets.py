"""Frequent item pairs, with exact co-occurrence counts for baskets of any size.

A very large basket generates far more pairs than the result can contain. However, two items that share n baskets
share at least one that is not among the n - 1 largest of either. Each item's n - 1 largest baskets are therefore
deferred during candidate generation and checked afterwards, only for the pairs that can still reach n. This is
the prefix filter used in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by
from smelthouse.operators.joins import Lookup, enrich, inner_join_lookup
from smelthouse.operators.pairs import (
    CHUNK_SIZE,
    generate_pairs,
    generate_small_group_pairs,
)
from smelthouse.operators.sampling import top_n_per_group
from smelthouse.storage.scratch import pin
from smelthouse.storage.sizes import materialize_unless_small


def frequent_pairs(
    df: DataFrame, min_baskets: int, size_threshold: int = CHUNK_SIZE
) -> DataFrame:
    """Find item pairs ``a`` < ``b`` that co-occur in at least ``min_baskets`` baskets.

    ``df`` must have ``basket`` and ``item`` columns. Duplicate rows and rows with a null are ignored.
    ``n_both``, ``n_a`` and ``n_b`` are basket counts, and ``lift`` is the ratio of ``n_both`` to its expected
    value under independence.
    """
    basket_items = pin(df.select("basket", "item").dropna().distinct())
    n_baskets = basket_items.select("basket").distinct().count()
    # An item below the minimum support cannot be part of any frequent pair.
    item_counts = materialize_unless_small(
        count_by(basket_items, "item", name="n").filter(F.col("n") >= min_baskets)
    )
    items = pin(
        inner_join_lookup(basket_items, Lookup.by("item", item_counts)).drop("n")
    )
    basket_sizes = count_by(items, "basket", name="size")
    if not basket_sizes.filter(F.col("size") > size_threshold).isEmpty():
        pair_counts = _count_pairs_with_large_baskets(
            items, basket_sizes, min_baskets, size_threshold
        )
    else:
        pair_counts = count_by(
            generate_small_group_pairs(items, "basket", "item"), "a", "b", name="n_both"
        )

    pairs = enrich(
        materialize_unless_small(pair_counts.filter(F.col("n_both") >= min_baskets)),
        *_build_item_lookups(item_counts, "n"),
    )
    lift = (
        F.col("n_both")
        * float(n_baskets)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select("a", "b", "n_both", "n_a", "n_b", lift.alias("lift"))


def _count_pairs_with_large_baskets(
    items: DataFrame, basket_sizes: DataFrame, min_baskets: int, size_threshold: int
) -> DataFrame:
    large_baskets = pin(basket_sizes.filter(F.col("size") > size_threshold))
    large_basket_items = pin(
        inner_join_lookup(items, Lookup.by("basket", large_baskets))
    )
    deferred_items = pin(
        top_n_per_group(
            large_basket_items, ["item"], [F.desc("size"), "basket"], min_baskets - 1
        )
    )
    prefix_items = pin(items.join(deferred_items, ["basket", "item"], "left_anti"))
    candidate_pairs = pin(
        count_by(
            generate_pairs(prefix_items, "basket", "item", size_threshold),
            "a",
            "b",
            name="n_seen",
        )
    )

    deferred_baskets = deferred_items.groupBy("item").agg(
        F.collect_list("basket").alias("deferred")
    )
    baskets_to_check = F.array_union(
        F.coalesce("deferred_a", F.array()), F.coalesce("deferred_b", F.array())
    )
    # A deferred basket is known to contain one item of the pair, so only the other needs a membership check.
    item_to_check = F.when(
        F.array_contains("deferred_a", F.col("basket")), F.col("b")
    ).otherwise(F.col("a"))
    membership_checks = pin(
        enrich(candidate_pairs, *_build_item_lookups(deferred_baskets, "deferred"))
        .filter(F.col("n_seen") + F.size(baskets_to_check) >= min_baskets)
        .withColumn("basket", F.explode_outer(baskets_to_check))
        .select("a", "b", "n_seen", _basket_item_key(item_to_check).alias("membership"))
    )
    membership_lookup = Lookup(
        large_basket_items,
        F.col("membership"),
        _basket_item_key(F.col("item")),
        ["basket"],
        unique=True,
    )
    return (
        enrich(membership_checks, membership_lookup)
        .groupBy("a", "b")
        .agg((F.max("n_seen") + F.count("basket")).alias("n_both"))
    )


def _basket_item_key(item: Column) -> Column:
    """Build a composite (basket, item) join key, or null if the basket is null."""
    return F.when(
        F.isnotnull("basket"), F.to_json(F.struct("basket", item.alias("item")))
    )


def _build_item_lookups(item_attributes: DataFrame, column: str) -> list[Lookup]:
    """Build lookups that add ``column`` for both items of a pair, as ``<column>_a`` and ``<column>_b``."""
    return [
        Lookup(
            item_attributes,
            F.col(side),
            F.col("item"),
            [F.col(column).alias(f"{column}_{side}")],
            unique=True,
        )
        for side in ("a", "b")
    ]
