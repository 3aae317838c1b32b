"""Approximate queries over a directory of typed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smelthouse.estimates import buyers, sketches
from smelthouse.plans.layers import read_layers
from smelthouse.sources.tables import read_raw_tables
from smelthouse.storage.snapshots import SnapshotStore


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column, to help distinguish keys from categorical codes."""
    return sketches.column_cardinalities(read_raw_tables(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily buyer sketches and use them to estimate distinct buyers per day, month and year."""
    store = SnapshotStore.temporary(spark)
    store.replace(
        buyers.DAILY_BUYERS,
        buyers.daily_sketches(read_layers(spark, data_dir).silver.sales),
    )
    return buyers.buyers_per_period(store.read(buyers.DAILY_BUYERS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five order value percentiles for each year."""
    return sketches.order_value_percentiles(read_layers(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer and product keys that each account for roughly 1% or more of the order lines."""
    return sketches.dominant_sales_keys(read_layers(spark, data_dir))
