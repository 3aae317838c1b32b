"""Duplicate detection queries over a directory of typed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smelthouse.identity.duplicates import duplicate_pairs, identity_clusters
from smelthouse.identity.match_model import scored_pairs
from smelthouse.plans.layers import read_layers


def customer_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs with the same customer number, or with the same birthdate and a fuzzy name match."""
    return duplicate_pairs(read_layers(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer id with its identity cluster and the cluster's surviving id."""
    return identity_clusters(read_layers(spark, data_dir))


def customer_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate id pairs with per-field agreement levels and the estimated match probability."""
    return scored_pairs(read_layers(spark, data_dir))
