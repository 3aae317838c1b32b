"""Model entry points that run on a directory of typed extracts. Predictive models hold out the final months."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from smelthouse.models import (
    demand,
    product_lines,
    recommendations,
    repeat_purchase,
    segments,
)
from smelthouse.plans.layers import read_layers

# Order date range covered by the extracts, and the end of the last full year in that range.
FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2024, 6, 30)
LAST_YEAR_END = date(2023, 12, 31)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with orders into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(read_layers(spark, data_dir))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in the six months after ``LAST_YEAR_END``."""
    return repeat_purchase.repeat_purchase_scores(
        read_layers(spark, data_dir), LAST_YEAR_END, LAST_DAY
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order lines per category for the last four weeks, using only earlier data."""
    cutoff = LAST_DAY - timedelta(days=demand.HORIZON_DAYS)
    return demand.demand_forecast(read_layers(spark, data_dir), FIRST_DAY, cutoff)


def product_line_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product line for every current product without using its own label."""
    return product_lines.suggest_product_lines(read_layers(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer that they had not bought by ``LAST_YEAR_END``."""
    return recommendations.recommend(read_layers(spark, data_dir), LAST_YEAR_END)
