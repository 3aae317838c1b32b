"""Entry points that compute the sales reports from a directory of typed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smelthouse.plans.layers import read_layers
from smelthouse.reports import customers, fulfilment, mart, products, revenue
from smelthouse.storage.snapshots import SnapshotStore


def sales_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalised table partitioned by order year, and read it back."""
    store = SnapshotStore.temporary(spark)
    mart.export(read_layers(spark, data_dir), store)
    return store.read(mart.SALES_MART)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts, customer counts and revenue, with cumulative and prior-year revenue."""
    return revenue.monthly_trend(read_layers(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's year-over-year monthly revenue change by volume, price, new and lost products."""
    return revenue.bridge(read_layers(spark, data_dir))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and cost per subcategory, per category and overall."""
    return revenue.category_rollup(read_layers(spark, data_dir))


def demographic_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and customer counts for every grouping set of country, gender and marital status."""
    return revenue.demographic_cube(read_layers(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each country."""
    return products.top_by_country(read_layers(spark, data_dir))


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, customer count, revenue, average price and margin of each current product."""
    return products.summary(read_layers(spark, data_dir))


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with the product cost and margin as of its order date."""
    return products.margins_at_order_date(read_layers(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.bought_together(read_layers(spark, data_dir))


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age, order count, total spend and days since the last order."""
    return customers.summary(read_layers(spark, data_dir))


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify customers by revenue: class A covers the first 80%, B the next 15% and C the rest."""
    return customers.abc_classes(read_layers(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly first-purchase cohort that orders in each later month."""
    return customers.cohort_retention(read_layers(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 95th percentile of order-to-ship days, per country and year."""
    return fulfilment.lead_times(read_layers(spark, data_dir))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines ordered, shipped and still open on each calendar day."""
    return fulfilment.daily_backlog(read_layers(spark, data_dir))
