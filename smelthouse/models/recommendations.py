"""Popularity-based product recommendations from customers with the same preferred category.

A ``shelf`` is a product category, defined by department and product line. A customer's ``taste`` is the category
they bought the most products from. Within each taste group, products are ranked by purchase share, smoothed
toward the global share. For a customer who has bought m products, the top k new ones lie within the first m + k
ranks, so the cost scales with the number of purchases and no pairwise customer or product comparison is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by, union_all
from smelthouse.functions.dates import day_literal
from smelthouse.functions.text import UNKNOWN, match_key
from smelthouse.operators.joins import Lookup, enrich, inner_join_lookup
from smelthouse.operators.numbering import add_row_numbers
from smelthouse.operators.sampling import top_n_per_group
from smelthouse.operators.skew import repartition_for_fanout
from smelthouse.plans.layers import Layers
from smelthouse.reports.customers import get_order_lines_until, filter_known_customers
from smelthouse.storage.scratch import pin, materialize_step
from smelthouse.storage.sizes import materialize_unless_small
from smelthouse.storage.tasks import limit_task_size

DEFAULT_TOP_K = 5

# Smoothing strength: at this many purchases, a taste group's shares carry the same weight as the global prior.
PRIOR_PURCHASES = 200
PLACES_PER_ROW = 10_000


def recommend(layers: Layers, cutoff: date, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``top_k`` products that each customer had not bought by ``cutoff``, ranked from 1.

    ``score`` estimates the product's share of that customer's purchases.
    """
    with limit_task_size(layers.silver.sales):
        return materialize_step(lambda: _top_recommendations(layers, cutoff, top_k))


def _top_recommendations(layers: Layers, cutoff: date, top_k: int) -> DataFrame:
    purchases = _purchases(layers, cutoff)
    customers = _customer_profiles(purchases, layers)
    rankings = _build_product_rankings(
        inner_join_lookup(purchases, Lookup.by("customer_id", customers))
    )
    product_lookup = Lookup.by(
        "place", rankings.select("place", "product_number", "weight")
    )
    candidates = (
        inner_join_lookup(
            _get_candidate_ranks(customers, rankings, top_k), product_lookup
        )
        .groupBy("customer_id", "product_number")
        .agg(F.max(F.col("weight") / F.col("taste_weight")).alias("score"))
        .join(purchases, ["customer_id", "product_number"], "left_anti")
    )
    ranked = top_n_per_group(
        candidates,
        ["customer_id"],
        [F.desc("score"), "product_number"],
        top_k,
        "offer_rank",
    )
    return ranked.select("customer_id", "offer_rank", "product_number", "score")


def _purchases(layers: Layers, cutoff: date) -> DataFrame:
    """Return distinct customer-product purchases of known products, with each product's ``shelf``."""
    category = F.concat_ws(
        " ", F.substring_index(match_key("cat_id"), "_", 1), "prd_line"
    ).alias("shelf")
    start_date = F.col("prd_start_dt")
    priority = F.struct(
        start_date <= day_literal(cutoff),
        F.col("prd_line") != UNKNOWN,
        start_date,
        category,
    )
    versions = layers.silver.products.groupBy(
        match_key("prd_key").alias("product_number")
    )
    categories = versions.agg(F.max(priority)["shelf"].alias("shelf"))
    order_lines = get_order_lines_until(layers, cutoff).select(
        "customer_id", match_key("sls_prd_key").alias("product_number")
    )
    return pin(
        inner_join_lookup(
            order_lines.dropna(),
            Lookup.by("product_number", materialize_unless_small(categories)),
        ).distinct()
    )


def _customer_profiles(purchases: DataFrame, layers: Layers) -> DataFrame:
    """Return each known customer's preferred category (``taste``) and distinct product count (``owned``)."""
    profiles = (
        count_by(purchases, "customer_id", "shelf")
        .groupBy("customer_id")
        .agg(
            F.max_by("shelf", F.struct("n_rows", "shelf")).alias("taste"),
            F.sum("n_rows").alias("owned"),
        )
    )
    return pin(filter_known_customers(profiles, layers))


def _build_product_rankings(purchases: DataFrame) -> DataFrame:
    """Rank products globally (null ``taste``) and then per taste group, in one row number sequence, ``place``."""
    buyer_counts = pin(count_by(purchases, "taste", "product_number", name="buyers"))
    (n_purchases,) = buyer_counts.agg(F.sum("buyers")).first()
    prior = buyer_counts.groupBy("product_number").agg(
        (F.sum("buyers") * PRIOR_PURCHASES / (n_purchases or 1)).alias("weight")
    )
    smoothed = enrich(buyer_counts, Lookup.by("product_number", prior)).withColumn(
        "weight", F.expr("weight + buyers")
    )
    return add_row_numbers(
        union_all([smoothed, prior]),
        "place",
        ["taste", F.desc("weight"), "product_number"],
    )


def _get_candidate_ranks(
    customers: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's candidate positions from the top of their group's ranking and the global ranking.

    The global ranking covers products that no one in the taste group has bought.
    """
    group_stats = rankings.groupBy("taste").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        (F.sum("buyers") + PRIOR_PURCHASES).alias("taste_weight"),
    )
    n_candidates = F.col("owned") + top_k
    n_products = rankings.filter(F.isnull("taste")).count()
    rank_ranges = F.array(
        _rank_range(F.col("first"), F.least(F.col("first") + n_candidates - 1, "last")),
        _rank_range(F.lit(1).cast("bigint"), F.least(n_candidates, F.lit(n_products))),
    )
    # A catch-all account has bought nearly every product, so chunk and repartition long ranges before exploding them.
    range_chunks = (
        enrich(customers, Lookup.by("taste", materialize_unless_small(group_stats)))
        .select("customer_id", "taste_weight", F.inline(rank_ranges))
        .withColumn(
            "first", F.explode(F.sequence("first", "last", F.lit(PLACES_PER_ROW)))
        )
    )
    ranks = F.sequence("first", F.least("last", F.col("first") + PLACES_PER_ROW - 1))
    return (
        repartition_for_fanout(range_chunks, "customer_id", "first")
        .withColumn("place", F.explode(ranks))
        .drop("first", "last")
    )


def _rank_range(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))
