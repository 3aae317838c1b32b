"""Reconciliation reports for the cleaning and join steps: dropped rows, changed values and unmatched keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.concurrency import map_jobs
from smelthouse.frames import count_by, union_all
from smelthouse.functions.dates import int_to_date
from smelthouse.functions.faults import broken_measures
from smelthouse.functions.money import total
from smelthouse.functions.text import match_key
from smelthouse.operators.checks import count_keys_by_source
from smelthouse.operators.joins import Lookup, enrich, inner_join_lookup
from smelthouse.plans.gold import (
    CUSTOMER_DIMENSION,
    DIMENSIONS,
    PRODUCT_DIMENSION,
    DerivedStarSchema,
    Dimension,
)
from smelthouse.operators.versions import flag_first_per_key
from smelthouse.plans.layers import Layers
from smelthouse.plans.silver import repair_sales_measures, with_derived_end_date
from smelthouse.storage.sizes import materialize_unless_small


def monthly_totals(layers: Layers) -> DataFrame:
    """Return line counts and revenue per order month for each layer, plus counts of fact rows with a null key.

    Bronze and silver line counts must match. Gold has more only where a dimension has duplicate natural keys.
    Stored layers are read independently. Derived layers are all computed from one scan of the raw order lines.
    """
    return (
        _derived_totals(layers)
        if isinstance(layers.star, DerivedStarSchema)
        else _stored_totals(layers)
    )


def _derived_totals(layers: Layers) -> DataFrame:
    """Compute totals from the raw lines, weighting gold by join fan-out to avoid generating surrogate keys."""

    def build_row_count_lookup(dimension: Dimension) -> Lookup:
        dim_df = layers.star.dimension(dimension, dimension.natural_key)
        counts_df = count_by(
            dim_df,
            dimension.comparable(dimension.natural_key).alias("key"),
            name=dimension.table,
        )
        return Lookup(
            counts_df,
            dimension.comparable(dimension.line_key),
            F.col("key"),
            [dimension.table],
            unique=True,
        )

    raw_df = layers.bronze.sales
    sales_df = enrich(
        raw_df, *map_jobs(raw_df.sparkSession, build_row_count_lookup, DIMENSIONS)
    )
    fanout = F.coalesce(CUSTOMER_DIMENSION.table, F.lit(1)) * F.coalesce(
        PRODUCT_DIMENSION.table, F.lit(1)
    )
    amount = repair_sales_measures()["sls_sales"]
    return sales_df.groupBy(
        F.trunc(int_to_date(F.col("sls_order_dt")), "month").alias("order_month")
    ).agg(
        F.count("*").alias("bronze_lines"),
        total("sls_sales").alias("bronze_amount"),
        F.count("*").alias("silver_lines"),
        total(amount).alias("silver_amount"),
        total(fanout).alias("gold_lines"),
        total(fanout * amount).alias("gold_amount"),
        total(F.when(F.isnull(PRODUCT_DIMENSION.table), fanout)).alias(
            "without_product"
        ),
        total(F.when(F.isnull(CUSTOMER_DIMENSION.table), fanout)).alias(
            "without_customer"
        ),
    )


def _stored_totals(layers: Layers) -> DataFrame:
    def aggregate_by_month(
        layer: str,
        df: DataFrame,
        date_col: Column | str,
        amount_col: str,
        *extra_aggs: Column,
    ) -> DataFrame:
        return df.groupBy(F.trunc(date_col, "month").alias("order_month")).agg(
            F.count("*").alias(f"{layer}_lines"),
            F.sum(amount_col).alias(f"{layer}_amount"),
            *extra_aggs,
        )

    unmatched_counts = [
        F.count_if(F.isnull(f"{name}_key")).alias(f"without_{name}")
        for name in ("product", "customer")
    ]
    totals_df = union_all(
        [
            aggregate_by_month(
                "bronze",
                layers.bronze.sales,
                int_to_date(F.col("sls_order_dt")),
                "sls_sales",
            ),
            aggregate_by_month(
                "silver", layers.silver.sales, "sls_order_dt", "sls_sales"
            ),
            aggregate_by_month(
                "gold",
                layers.star.fact,
                "order_date",
                "sales_amount",
                *unmatched_counts,
            ),
        ]
    )
    return totals_df.groupBy("order_month").agg(
        *[total(name).alias(name) for name in totals_df.columns[1:]]
    )


def repair_impact(layers: Layers) -> DataFrame:
    """Return repaired line counts and revenue before and after repair, grouped by the state of the raw measures."""

    def classify_measure(measure: str) -> Column:
        raw_value = F.col(f"sls_{measure}")
        sign = (
            F.when(raw_value < 0, "negative")
            .when(raw_value == 0, "zero")
            .when(raw_value > 0, "positive")
        )
        return sign.otherwise("missing").alias(f"{measure}_state")

    repaired = repair_sales_measures()
    sales_df = layers.bronze.sales.withColumns(
        {"amount": repaired["sls_sales"], "price": repaired["sls_price"]}
    )
    amount, price = F.col("amount"), F.col("price")
    return sales_df.groupBy(
        classify_measure("sales"),
        classify_measure("quantity"),
        classify_measure("price"),
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_if(~amount.eqNullSafe(F.col("sls_sales"))).alias("sales_changed"),
        F.count_if(~price.eqNullSafe(F.col("sls_price"))).alias("price_changed"),
        F.count_if(broken_measures(amount, F.col("sls_quantity"), price)).alias(
            "still_invalid"
        ),
        total("sls_sales").alias("amount_before"),
        total(amount).alias("amount_after"),
    )


def dropped_customer_records(layers: Layers) -> DataFrame:
    """Return raw customer records excluded from silver, labeled ``null_id``, ``older`` or ``tie`` (lost a tiebreak)."""
    raw_df = layers.bronze.customers
    id_stats_df = raw_df.groupBy("cst_id").agg(
        F.count("*").alias("n"), F.max("cst_create_date").alias("kept_create_date")
    )
    duplicates_df = inner_join_lookup(
        raw_df,
        Lookup.by(
            "cst_id",
            materialize_unless_small(id_stats_df.filter(F.col("n") > 1).drop("n")),
        ),
    )
    flagged_df = flag_first_per_key(
        duplicates_df, ["cst_id"], [F.desc("cst_create_date"), *raw_df.columns], "kept"
    )
    reason = (
        F.when(F.isnull("cst_id"), "null_id")
        .when(F.col("cst_create_date").eqNullSafe(F.col("kept_create_date")), "tie")
        .otherwise("older")
    )
    dropped_df = union_all(
        [flagged_df.filter(~F.col("kept")), raw_df.filter(F.isnull("cst_id"))]
    )
    return dropped_df.select(
        *raw_df.columns, reason.alias("reason"), "kept_create_date"
    )


def end_date_changes(layers: Layers) -> DataFrame:
    """Return product versions whose silver end date differs from the source, with the type of mismatch."""
    versions_df = with_derived_end_date(layers.bronze.products).select(
        "prd_id",
        "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("source_end"),
        "derived_end",
    )
    source_end = F.col("source_end")
    derived_end = F.col("derived_end")
    finding = (
        F.when(source_end < F.col("start_date"), "ends_before_start")
        .when(source_end.isNull(), "left_open")
        .when(derived_end.isNull(), "reopened")
        .when(source_end < derived_end, "gap")
        .otherwise("overlap")
    )
    return versions_df.filter(~source_end.eqNullSafe(derived_end)).withColumn(
        "finding", finding
    )


def source_coverage(layers: Layers) -> DataFrame:
    """Count customer numbers by their presence in the CRM and the two ERP feeds."""
    sources = {
        "crm": (layers.silver.customers, match_key("cst_key")),
        "demographics": (layers.silver.demographics, match_key("cid")),
        "locations": (layers.silver.locations, match_key("cid")),
    }
    return (
        count_keys_by_source(sources)
        .filter(F.isnotnull("key"))
        .groupBy(*[(F.col(name) > 0).alias(f"in_{name}") for name in sources])
        .agg(
            F.count("*").alias("n_numbers"),
            F.count_if(F.greatest(*sources) > 1).alias("n_repeated"),
        )
    )


def category_coverage(layers: Layers) -> DataFrame:
    """Classify each CRM or ERP category code as ``unlisted``, ``repeated``, ``unused`` or ``ok``."""
    categories_df = layers.silver.categories.select(
        match_key("id").alias("category_id"), F.lit(True).alias("listed")
    )
    products_df = layers.silver.products.select(
        match_key("cat_id").alias("category_id"),
        F.isnull("prd_end_dt").alias("current"),
    )
    status = (
        F.when(F.col("n_listed") == 0, "unlisted")
        .when(F.col("n_listed") > 1, "repeated")
        .when(F.col("n_versions") == 0, "unused")
        .otherwise("ok")
    )
    return (
        union_all([categories_df, products_df])
        .filter(F.isnotnull("category_id"))
        .groupBy("category_id")
        .agg(
            F.count("listed").alias("n_listed"),
            F.count("current").alias("n_versions"),
            F.count_if("current").alias("n_current"),
        )
        .withColumn("status", status)
    )
