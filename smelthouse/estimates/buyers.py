"""Approximate distinct buyers per period. Daily distinct counts are not additive, but daily sketches can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.estimates.sketches import distinct_sketch
from smelthouse.frames import explode_entries

DAILY_BUYERS = "daily_buyers"


def daily_sketches(sales_df: DataFrame) -> DataFrame:
    """Aggregate cleaned order lines into a line count and a HyperLogLog sketch of buyers per order date."""
    return (
        sales_df.dropna(subset=["sls_order_dt", "sls_cust_id"])
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count("*").alias("n_lines"),
            distinct_sketch(F.col("sls_cust_id")).alias("buyers"),
        )
    )


def buyers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up line counts and distinct buyer estimates by day, month and year. A day may have one sketch per load."""
    periods = {
        "day": {"period_start": F.col("order_date")},
        "month": {"period_start": F.trunc("order_date", "month")},
        "year": {"period_start": F.trunc("order_date", "year")},
    }
    return (
        sketches_df.select(explode_entries("grain", periods), "n_lines", "buyers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )
