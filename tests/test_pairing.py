"""Compare operators that avoid generating all pairs against brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from smelthouse.operators.baskets import frequent_pairs
from smelthouse.operators.components import connected_components, build_spanning_edges
from smelthouse.operators.pairs import generate_pairs
from smelthouse.operators.spelling import one_edit_groups
from tests.support import to_multiset


@pytest.mark.parametrize("chunk_size", [4, 100])
def test_pairs_within_groups_are_generated_exactly_once(spark, chunk_size):
    sizes = (1, 2, 4, 5, 37)
    members_df = spark.createDataFrame(
        [(size, n) for size in sizes for n in range(size)], "size int, member int"
    )
    expected = [
        (size, *pair)
        for size in sizes
        for pair in itertools.combinations(range(size), 2)
    ]
    assert to_multiset(
        generate_pairs(members_df, "size", "member", chunk_size)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(3, 100), (3, 5), (1, 5), (4, 2)]
)
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, min_baskets, large_basket
):
    rng = random.Random(large_basket)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [30, 25, 20, 12, 12, 8] + [1, 2, 3, 4] * 15
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = spark.createDataFrame(
        [*rows, *rows[:9], (None, 1), (999, None)], "basket int, item int"
    )
    assert to_multiset(
        frequent_pairs(items_df, min_baskets, large_basket)
    ) == to_multiset(expected)


def test_frequent_pairs_does_not_explode_huge_baskets(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_basket_df = spark.createDataFrame([(2, 5), (2, 6)], large_baskets_df.schema)
    assert to_multiset(
        frequent_pairs(large_baskets_df.union(small_basket_df), 3)
    ) == to_multiset([(5, 6, 3, 3, 3, 1.0)])


def within_one_edit(a: str, b: str) -> bool:
    longer, shorter = sorted((a, b), key=len, reverse=True)
    positions = range(len(longer))
    return a == b or any(
        longer[:i] + longer[i + 1 :] in (shorter, shorter[:i] + shorter[i + 1 :])
        for i in positions
    )


def test_texts_share_a_group_iff_within_one_edit(spark):
    rng = random.Random(2)
    short_texts = [
        "".join(letters)
        for size in range(4)
        for letters in itertools.product("a|\U0001d11e", repeat=size)
    ]
    texts = [(0, text) for text in short_texts]
    for block in range(1, 150):
        text = "".join(rng.choices("abя ", k=rng.randrange(1, 25)))
        for _ in range(3):
            texts.append((block, text))
            edit_pos = rng.randrange(len(text) + 1)
            text = (
                text[:edit_pos]
                + rng.choice(["", "a", "é"])
                + text[edit_pos + rng.randrange(2) :]
            )

    df = spark.createDataFrame(
        [(n, *entry) for n, entry in enumerate(texts)], "id int, block int, text string"
    )
    groups = defaultdict(set)
    for row in one_edit_groups(df, "block", "text").collect():
        groups[row.group].add(row.id)

    actual_pairs = {
        pair
        for ids in groups.values()
        for pair in itertools.combinations(sorted(ids), 2)
    }
    assert actual_pairs == {
        (i, j)
        for (i, (block_a, a)), (j, (block_b, b)) in itertools.combinations(
            enumerate(texts), 2
        )
        if block_a == block_b and within_one_edit(a, b)
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1_200, leaf) for leaf in range(1_000, 1_100)),
        *((-rng.randrange(1, 150), -rng.randrange(150, 300)) for _ in range(160)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_group_of_n_has_n_minus_one_spanning_edges(spark):
    members_df = spark.range(1, 50_001).select(F.lit("shared").alias("group"), "id")
    assert to_multiset(
        build_spanning_edges(members_df, "group", "id").groupBy("low").count()
    ) == to_multiset([(1, 49_999)])
