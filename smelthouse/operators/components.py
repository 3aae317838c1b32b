"""Connected components of a graph whose nodes are ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.operators.joins import Lookup, enrich, inner_join_lookup
from smelthouse.storage.scratch import materialize_with_aggregate, release_materialized
from smelthouse.storage.sizes import materialize_unless_small


def build_spanning_edges(
    members: DataFrame, group_col: str, node_col: str
) -> DataFrame:
    """Build edges ``high`` > ``low`` from each member to the minimum node of its group.

    This gives the same connectivity as all pairs, with only n - 1 edges for a group of n nodes.
    """
    group_bounds = members.groupBy(group_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_highest")
    )
    group_roots = materialize_unless_small(
        group_bounds.filter(F.col("low") < F.col("_highest")).drop("_highest")
    )
    edges = inner_join_lookup(members, Lookup.by(group_col, group_roots)).filter(
        F.col(node_col) > F.col("low")
    )
    return edges.select(F.col(node_col).alias("high"), "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum reachable id. Component roots are omitted.

    In each iteration, a node's parent is its minimum lower neighbour. The edge to the parent is redirected to the
    grandparent, and the node's other edges are redirected to the parents of both endpoints. Path lengths halve
    per iteration until every component is a star (based on Liu and Tarjan, "Simple Concurrent Connected
    Components Algorithms", 2022). The edge count never grows and no adjacency lists are collected. Each
    iteration materializes its result and releases the previous one.
    """
    edges, n_changed = materialize_with_aggregate(
        edges.select("high", "low"), F.count("*")
    )
    while n_changed:
        parents = materialize_unless_small(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent"))
        )
        contracted, n_changed = materialize_with_aggregate(
            _contract_edges(edges.select("high", "low"), parents), F.count_if("moved")
        )
        release_materialized(edges, parents)
        edges = contracted
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    lookups = [
        Lookup(
            parents,
            F.col(end),
            F.col("node"),
            [F.col("parent").alias(f"above_{end}")],
            unique=True,
        )
        for end in ("high", "low")
    ]
    is_parent_edge = F.col("low") == F.col("above_high")
    new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
    new_dst = F.coalesce("above_low", "low")
    return (
        enrich(edges, *lookups)
        .filter(new_src != new_dst)
        .groupBy(
            F.greatest(new_src, new_dst).alias("high"),
            F.least(new_src, new_dst).alias("low"),
        )
        .agg(F.bool_or(~is_parent_edge | F.isnotnull("above_low")).alias("moved"))
    )
