"""Shipping lead time and backlog reports. Order lines with missing or implausible dates are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.functions.money import total
from smelthouse.functions.text import report_label
from smelthouse.operators.percentiles import cumulative_histogram, percentile
from smelthouse.plans.layers import Layers
from smelthouse.quality.rules import is_plausible_sale_date


def lead_times(layers: Layers) -> DataFrame:
    """Compute order-to-ship days and count lines shipped after the payment due date, per country and order year."""
    group_keys = ["country", "order_year"]
    shipped_lines = (
        layers.star.sales("country", "order_date", "shipping_date", "due_date")
        .filter(_has_plausible_ship_date("order_date", "shipping_date"))
        .select(
            report_label("country").alias("country"),
            F.year("order_date").alias("order_year"),
            F.datediff("shipping_date", "order_date").alias("days"),
            (F.col("shipping_date") > F.col("due_date")).alias("late"),
        )
    )
    histogram = cumulative_histogram(
        shipped_lines, group_keys, "days", F.count_if("late").alias("n_late")
    )
    return histogram.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_lines"),
        (F.sum(F.col("days") * F.col("n_rows")) / F.sum("n_rows")).alias("mean_days"),
        percentile("days", 50).alias("median_days"),
        percentile("days", 95).alias("p95_days"),
        F.sum("n_late").alias("shipped_after_due"),
    )


def daily_backlog(layers: Layers) -> DataFrame:
    """Compute the count and revenue of unshipped order lines at the end of each calendar day.

    Each line produces two events, ordered and shipped, regardless of how long it stays open. The unpartitioned
    windows run over daily aggregates, which the plausible date range limits to fewer than 20,000 rows.
    """
    order_lines = layers.silver.sales.filter(
        _has_plausible_ship_date("sls_order_dt", "sls_ship_dt")
    )
    events = order_lines.unpivot(
        "sls_sales", ["sls_order_dt", "sls_ship_dt"], "event", "day"
    )
    is_order = F.col("event") == "sls_order_dt"
    daily_totals = events.groupBy("day").agg(
        F.count_if(is_order).alias("ordered"),
        F.count_if(~is_order).alias("shipped"),
        (
            total(F.when(is_order, F.col("sls_sales")))
            - total(F.when(~is_order, F.col("sls_sales")))
        ).alias("change"),
    )
    day_window = Window.orderBy("day")
    backlog_intervals = daily_totals.withColumns(
        {
            "open_lines": F.sum(F.col("ordered") - F.col("shipped")).over(day_window),
            "open_amount": F.sum("change").over(day_window),
            "last_day": F.coalesce(
                F.date_sub(F.lead("day").over(day_window), 1), "day"
            ),
        }
    )
    is_event_day = F.col("calendar_date") == F.col("day")
    return backlog_intervals.withColumn(
        "calendar_date", F.explode(F.sequence("day", "last_day"))
    ).select(
        "calendar_date",
        F.when(is_event_day, F.col("ordered")).otherwise(0).alias("ordered_lines"),
        F.when(is_event_day, F.col("shipped")).otherwise(0).alias("shipped_lines"),
        "open_lines",
        "open_amount",
    )


def _has_plausible_ship_date(order_col: str, ship_col: str) -> Column:
    return (
        is_plausible_sale_date(order_col)
        & is_plausible_sale_date(ship_col)
        & (F.col(ship_col) >= F.col(order_col))
    )
