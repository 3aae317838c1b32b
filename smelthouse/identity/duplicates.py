"""Rule-based detection of duplicate customers.

Two ids match if they have the same customer number, or the same plausible birthdate and full names
within an edit distance of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.functions.dates import day_literal
from smelthouse.functions.text import UNKNOWN, match_key
from smelthouse.operators.components import connected_components, build_spanning_edges
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.operators.pairs import generate_pairs
from smelthouse.operators.spelling import one_edit_groups
from smelthouse.operators.versions import latest_first_sort_key
from smelthouse.plans.gold import CUSTOMER_DIMENSION
from smelthouse.plans.layers import Layers
from smelthouse.quality.rules import MIN_BIRTHDATE
from smelthouse.storage.scratch import pin
from smelthouse.storage.sizes import materialize_unless_small

_NUMBER_GROUP_PREFIX = "number|"


def normalize_customers(layers: Layers) -> DataFrame:
    """Return the customer dimension with match attributes uppercased and placeholder values replaced by null."""
    customers = layers.star.dimension(
        CUSTOMER_DIMENSION, *CUSTOMER_DIMENSION.attributes
    )
    return customers.withColumns(
        {
            "customer_number": match_key("customer_number"),
            "first_name": F.upper(F.nullif("first_name", F.lit(""))),
            "last_name": F.upper(F.nullif("last_name", F.lit(""))),
            "birthdate": F.when(
                F.col("birthdate") >= day_literal(MIN_BIRTHDATE), F.col("birthdate")
            ),
            "gender": F.upper(F.nullif("gender", F.lit(UNKNOWN))),
            "country": F.upper(F.nullif("country", F.lit(UNKNOWN))),
        }
    )


def link_groups(customers: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``group`` rows. Two ids match if and only if they share a group."""
    by_number = customers.select(
        "customer_id",
        F.concat(F.lit(_NUMBER_GROUP_PREFIX), "customer_number").alias("group"),
    )
    full_name = F.concat("first_name", F.lit(" "), "last_name").alias("name")
    by_name = one_edit_groups(
        customers.select("customer_id", "birthdate", full_name).dropna(),
        "birthdate",
        "name",
    )
    return by_number.dropna().unionByName(by_name.select("customer_id", "group"))


def duplicate_pairs(layers: Layers) -> DataFrame:
    """Return all matching id pairs, flagged by whether they match on customer number, name and birthdate, or both."""
    match_groups = pin(link_groups(normalize_customers(layers)))
    is_number_match = F.col("group").startswith(_NUMBER_GROUP_PREFIX)
    return (
        generate_pairs(match_groups, "group", "customer_id")
        .groupBy(F.col("a").alias("id_a"), F.col("b").alias("id_b"))
        .agg(
            F.bool_or(is_number_match).alias("same_number"),
            F.bool_or(~is_number_match).alias("same_person"),
        )
    )


def identity_clusters(layers: Layers) -> DataFrame:
    """Assign each customer id to a cluster using the connected components of the match graph.

    ``cluster_id`` is the smallest id in the cluster, and ``surviving_id`` is the id with the latest record.
    """
    customers = normalize_customers(layers)
    components = connected_components(
        build_spanning_edges(pin(link_groups(customers)), "group", "customer_id")
    )
    members = materialize_unless_small(
        customers.select("customer_id", "create_date")
        .distinct()
        .join(components, F.col("customer_id") == F.col("node"), "left")
        .select(
            "customer_id",
            "create_date",
            F.coalesce("component", "customer_id").alias("cluster_id"),
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.min_by(
            "customer_id", F.struct(latest_first_sort_key("create_date"), "customer_id")
        ).alias("surviving_id"),
    )
    return enrich(members, Lookup.by("cluster_id", clusters)).drop("create_date")
