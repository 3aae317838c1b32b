"""Product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.functions.money import total
from smelthouse.functions.text import match_key, report_label
from smelthouse.operators.baskets import frequent_pairs
from smelthouse.operators.joins import Lookup
from smelthouse.operators.sampling import top_n_per_group
from smelthouse.operators.versions import enrich_as_of
from smelthouse.plans.layers import Layers
from smelthouse.storage.scratch import pin
from smelthouse.storage.tasks import limit_task_size

NUM_TOP_PRODUCTS = 10
MIN_SHARED_ORDERS = 3


def top_by_country(layers: Layers, size: int = NUM_TOP_PRODUCTS) -> DataFrame:
    """Return the top ``size`` products by revenue per customer country, breaking ties by lowest product key."""
    product_sales = (
        layers.star.sales("country", "product_key", "sales_amount", "quantity")
        .filter(F.isnotnull("product_key"))
        .groupBy(report_label("country").alias("country"), "product_key")
        .agg(
            total("sales_amount").alias("sales_amount"),
            total("quantity").alias("quantity"),
        )
    )
    ranked = top_n_per_group(
        product_sales,
        ["country"],
        [F.desc("sales_amount"), "product_key"],
        size,
        "sales_rank",
    )
    return ranked.join(layers.star.products, "product_key").select(
        "country",
        "sales_rank",
        "product_key",
        "product_number",
        "product_name",
        "sales_amount",
        "quantity",
    )


def summary(layers: Layers) -> DataFrame:
    """Summarize each product dimension row, with or without sales. The margin uses the current cost."""
    metrics = {
        "n_orders": F.count_distinct(match_key("order_number")),
        "n_customers": F.count_distinct("customer_key"),
        "quantity": F.sum("quantity"),
        "sales_amount": F.sum("sales_amount"),
    }
    with limit_task_size(layers.silver.sales):
        by_product = layers.star.fact.groupBy("product_key")
        product_sales = pin(
            by_product.agg(*[expr.alias(name) for name, expr in metrics.items()])
        )
    return (
        layers.star.products.join(product_sales, "product_key", "left")
        .fillna(0, list(metrics))
        .select(
            "product_key",
            "product_number",
            *metrics,
            F.try_divide("sales_amount", "quantity").alias("average_price"),
            (F.col("sales_amount") - F.col("quantity") * F.col("product_cost")).alias(
                "margin"
            ),
        )
    )


def margins_at_order_date(layers: Layers) -> DataFrame:
    """Join each order line to the product version effective on its order date and compute the margin at that cost.

    Silver versions are contiguous and the latest is open-ended. After excluding versions superseded on their
    start date, an as-of join on the start date alone therefore always matches an effective version.
    """
    order_lines = layers.silver.sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    versions = layers.silver.products.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    )
    lookup = Lookup(
        versions, match_key("sls_prd_key"), match_key("prd_key"), ["prd_id", "prd_cost"]
    )
    margin = F.col("sls_sales") - F.col("sls_quantity").cast("bigint") * F.col(
        "prd_cost"
    )
    return enrich_as_of(order_lines, lookup, "sls_order_dt", "prd_start_dt").withColumn(
        "margin", margin
    )


def bought_together(layers: Layers, min_orders: int = MIN_SHARED_ORDERS) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders. A lift of 1 means independence."""
    items = layers.silver.sales.select(
        match_key("sls_ord_num").alias("basket"), match_key("sls_prd_key").alias("item")
    )
    return frequent_pairs(items, min_orders).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )
