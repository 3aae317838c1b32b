"""Customer reports. Order lines are always aggregated per customer first to limit skew from catch-all accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.frames import count_by
from smelthouse.functions.dates import day_literal, month_number, within
from smelthouse.functions.text import match_key
from smelthouse.operators.numbering import add_running_totals
from smelthouse.plans.layers import Layers
from smelthouse.quality.rules import MIN_SALE_DATE

# A customer qualifies for a class if higher-ranked customers account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_order_lines_until(layers: Layers, end_date: date) -> DataFrame:
    """Return silver order lines with a plausible order date up to ``end_date``, with the buyer as ``customer_id``."""
    order_lines = layers.silver.sales.filter(
        within(F.col("sls_order_dt"), MIN_SALE_DATE, end_date)
    )
    return order_lines.withColumnRenamed("sls_cust_id", "customer_id")


def filter_known_customers(aggregated_df: DataFrame, layers: Layers) -> DataFrame:
    """Filter an aggregate to the rows whose ``customer_id`` exists in the CRM."""
    customer_ids = layers.silver.customers.select(F.col("cst_id").alias("customer_id"))
    # Avoid a semi join: the optimizer would push it below the aggregate, where the join key is still skewed.
    return aggregated_df.join(customer_ids, "customer_id")


def summary(layers: Layers) -> DataFrame:
    """Summarize each customer dimension row, with or without orders. Recency ignores implausible dates."""
    today = day_literal(layers.today)
    order_date = F.col("order_date")
    plausible_order_date = F.when(
        within(order_date, MIN_SALE_DATE, layers.today), order_date
    )
    metrics = {
        "n_orders": F.count_distinct(match_key("order_number")),
        "n_products": F.count_distinct("product_key"),
        "sales_amount": F.sum("sales_amount"),
        "first_order": F.min(plausible_order_date),
        "last_order": F.max(plausible_order_date),
    }
    customer_sales = layers.star.fact.groupBy("customer_key").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    age = F.timestamp_diff(
        "YEAR", F.col("birthdate").cast("timestamp_ntz"), today.cast("timestamp_ntz")
    )
    return (
        layers.star.customers.join(customer_sales, "customer_key", "left")
        .fillna(0, ["n_orders", "n_products", "sales_amount"])
        .select(
            "customer_key",
            "customer_id",
            age.cast("int").alias("age"),
            *metrics,
            F.datediff(today, "last_order").alias("recency_days"),
        )
    )


def abc_classes(layers: Layers) -> DataFrame:
    """Rank customers with positive revenue and classify each by the revenue share of higher-ranked customers."""
    revenue = layers.silver.sales.groupBy(
        F.col("sls_cust_id").alias("customer_id")
    ).agg(F.sum("sls_sales").alias("sales_amount"))
    buyers = filter_known_customers(revenue.filter(F.col("sales_amount") > 0), layers)
    preceding_total = (F.col("running_total") - F.col("sales_amount")).cast(
        "decimal(19)"
    )
    grand_total = F.col("grand_total").cast("decimal(19)")
    abc_class = (
        F.when(preceding_total * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return add_running_totals(
        buyers, [F.desc("sales_amount"), "customer_id"], "sales_amount"
    ).select(
        "customer_id",
        "sales_amount",
        F.col("position").alias("sales_rank"),
        F.col("running_total").alias("running_sales"),
        abc_class.alias("abc_class"),
    )


def cohort_retention(layers: Layers) -> DataFrame:
    """Compute active customers and retention by first-purchase month and months since that purchase."""
    months = get_order_lines_until(layers, layers.today).select(
        "customer_id", F.trunc("sls_order_dt", "month").alias("month")
    )
    active = months.distinct().withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    active_counts = count_by(
        filter_known_customers(active, layers),
        "cohort_month",
        months_since,
        name="n_active",
    )
    cohort_size = F.first("n_active").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return active_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.expr("n_active / cohort_size")
    )
