"""Revenue reports by period, product hierarchy and customer segment. Unmatched fact rows are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.frames import union_all
from smelthouse.functions.dates import month_number
from smelthouse.functions.money import total
from smelthouse.functions.text import match_key, report_label
from smelthouse.plans.layers import Layers
from smelthouse.storage.scratch import pin


def monthly_trend(layers: Layers) -> DataFrame:
    """Return one row per month with sales. The unpartitioned windows stay small, at one row per month."""
    sales = layers.star.sales(
        "order_number", "customer_key", "order_date", "quantity", "sales_amount"
    )
    monthly_sales = (
        sales.filter(F.isnotnull("order_date"))
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count_distinct(match_key("order_number")).alias("n_orders"),
            F.count_distinct("customer_key").alias("n_customers"),
            total("quantity").alias("quantity"),
            total("sales_amount").alias("sales_amount"),
        )
    )
    month_window = Window.orderBy(month_number("order_month"))
    return monthly_sales.withColumns(
        {
            "running_sales": F.sum("sales_amount").over(month_window),
            "prior_year_sales": F.sum("sales_amount").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    )


def bridge(layers: Layers) -> DataFrame:
    """Decompose each category's year-over-year change in monthly revenue.

    A product's change splits into volume and price effects if it sold a positive quantity in both months, and
    is otherwise reported as new, lost or unexplained. Only months with sales in both years are compared.
    """
    sales = layers.star.sales(
        "order_date", "category", "product_key", "quantity", "sales_amount"
    )
    group_keys = [
        F.trunc("order_date", "month").alias("order_month"),
        report_label("category").alias("category"),
    ]
    monthly_sales = pin(
        sales.dropna(subset="order_date")
        .groupBy(*group_keys, "product_key")
        .agg(total("quantity").alias("units"), total("sales_amount").alias("amount"))
    )
    prior_year = monthly_sales.withColumn(
        "order_month", F.add_months("order_month", 12)
    ).withColumnsRenamed({"units": "prior_units", "amount": "prior_amount"})
    measures = ["units", "amount", "prior_units", "prior_amount"]
    by_product = union_all([monthly_sales, prior_year]).groupBy(
        "order_month", "category", "product_key"
    )
    units, amount, prior_units, prior_amount = map(F.col, measures)
    has_product = F.isnotnull("product_key")
    change = F.coalesce(amount, F.lit(0)) - F.coalesce(prior_amount, F.lit(0))
    volume_numerator = (units - prior_units).cast("decimal(19)") * prior_amount
    sold_in_both_periods = has_product & (units > 0) & (prior_units > 0)
    volume_effect = F.call_function(
        "div", volume_numerator, F.when(sold_in_both_periods, prior_units)
    )
    effects = {
        "volume_effect": total(volume_effect),
        "price_effect": total(change - volume_effect),
        "new_products": total(F.when(has_product & prior_amount.isNull(), change)),
        "lost_products": total(F.when(has_product & amount.isNull(), change)),
    }
    category_totals = (
        by_product.agg(*[F.sum(name).alias(name) for name in measures])
        .groupBy("order_month", "category")
        .agg(
            total(amount).alias("sales_amount"),
            total(prior_amount).alias("prior_year_sales"),
            *[effect.alias(name) for name, effect in effects.items()],
            (total(change) - sum(effects.values())).alias("unexplained"),
        )
    )
    common_months = (
        monthly_sales.select("order_month")
        .distinct()
        .intersect(prior_year.select("order_month").distinct())
    )
    return category_totals.join(common_months, "order_month", "left_semi")


def category_rollup(layers: Layers) -> DataFrame:
    """Roll up lines, units, revenue and current cost by subcategory (``depth`` 2), category (1) and overall (0)."""
    levels = ["category", "subcategory"]
    measures = ["n_lines", "quantity", "sales_amount", "cost_amount"]
    sales = layers.star.sales(*levels, "product_cost", "quantity", "sales_amount")
    subcategory_totals = sales.groupBy(
        *[report_label(level).alias(level) for level in levels]
    ).agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum(F.col("quantity").cast("bigint") * F.col("product_cost")).alias(
            "cost_amount"
        ),
    )
    # Spark's rollup omits the grand total for empty input, so add a placeholder row that does not affect the sums.
    placeholder_df = sales.sparkSession.range(1, numPartitions=1).toDF("n_lines")
    depth = F.lit(len(levels)) - F.bit_count(F.grouping_id())
    return (
        union_all([subcategory_totals, placeholder_df])
        .rollup(*levels)
        .agg(depth.alias("depth"), *[total(name).alias(name) for name in measures])
        .filter("n_lines > 0 OR depth = 0")
        .select("depth", *levels, *measures)
    )


def demographic_cube(layers: Layers) -> DataFrame:
    """Compute a cube of line counts, customer counts and revenue over three customer attributes; null means "all".

    The fact table is pre-aggregated to one row per customer before the cube multiplies the row count by eight.
    """
    attributes = ["country", "gender", "marital_status"]
    sales = layers.star.sales("customer_id", *attributes, "sales_amount")
    per_customer = sales.groupBy("customer_id", *attributes).agg(
        F.count("*").alias("n_lines"), F.sum("sales_amount").alias("sales_amount")
    )
    return (
        per_customer.withColumns({name: report_label(name) for name in attributes})
        .cube(*attributes)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("customer_id").alias("n_customers"),
            total("sales_amount").alias("sales_amount"),
        )
    )
