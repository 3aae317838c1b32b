"""Single-pass estimates of distinct counts, percentiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import explode_entries, union_with_label
from smelthouse.functions.money import total
from smelthouse.functions.text import match_key
from smelthouse.plans.layers import Layers

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# With this many counters, the count error is below 0.1% of all values. A 0.75% threshold therefore returns
# every key with a share of at least 1%, and none with a share below 0.5%.
TRACKED_KEYS = 4_000
DOMINANT_SHARE = 0.0075


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    # Hash the values first, because Spark's HLL sketch does not handle dates or empty strings.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def column_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of every column."""

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        column_stats = {
            name: {
                "n_values": F.count(name),
                "approx_distinct": F.least(
                    F.hll_sketch_estimate(distinct_sketch(F.col(name))), F.count(name)
                ),
            }
            for name in df.columns
        }
        return df.select(explode_entries("column_name", column_stats))

    return union_with_label(
        "table_name", {table: estimate_cardinality(df) for table, df in tables.items()}
    )


def order_value_percentiles(layers: Layers) -> DataFrame:
    """Estimate percentiles of order totals, grouped by the year of each order's earliest order date."""
    orders = (
        layers.silver.sales.filter(F.isnotnull("sls_ord_num"))
        .groupBy(match_key("sls_ord_num"))
        .agg(
            F.year(F.min("sls_order_dt")).alias("order_year"),
            total("sls_sales").alias("value"),
        )
        .filter(F.isnotnull("order_year"))
    )
    percentile_values = F.percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    return (
        orders.groupBy("order_year")
        .agg(
            F.count("*").alias("n_orders"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), percentile_values).alias(
                "values"
            ),
        )
        .select(
            "order_year",
            "n_orders",
            F.explode("values").alias("percentile", "order_value"),
        )
        .select("order_year", "percentile", "n_orders", "order_value")
    )


def dominant_keys(
    df: DataFrame, keys: Mapping[str, Column], min_share: float = DOMINANT_SHARE
) -> DataFrame:
    """Find each key's heavy hitters: values making up roughly ``min_share`` or more of its non-null values."""
    max_hot_keys = int(1 / min_share) + 1
    max_items_tracked = F.lit(max(TRACKED_KEYS, max_hot_keys))
    key_stats = {
        name: {
            "heaviest": F.call_function(
                "approx_top_k",
                key.cast("string"),
                F.lit(max_hot_keys + 1),
                max_items_tracked,
            ),
            "n_values": F.count(key),
        }
        for name, key in keys.items()
    }
    return (
        df.select(explode_entries("column_name", key_stats))
        .select(
            "column_name",
            F.inline("heaviest").alias("key_value", "approx_lines"),
            "n_values",
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_lines") >= F.col("n_values") * min_share)
        )
    )


def dominant_sales_keys(layers: Layers) -> DataFrame:
    """Find hot customer and product keys in the raw order lines, such as a shared walk-in customer account."""
    keys = {
        "sls_cust_id": F.col("sls_cust_id"),
        "sls_prd_key": match_key("sls_prd_key"),
    }
    return dominant_keys(layers.bronze.sales, keys)
