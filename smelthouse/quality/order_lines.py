"""Order line audits: order consistency, price outliers, quarantine of invalid rows, and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by
from smelthouse.functions.dates import int_to_date
from smelthouse.functions.faults import any_violation
from smelthouse.functions.text import match_key
from smelthouse.operators.joins import Lookup, enrich, inner_join_lookup
from smelthouse.operators.percentiles import cumulative_histogram, percentile
from smelthouse.operators.sampling import sample_from_files, stratified_sample
from smelthouse.operators.sieves import flag_bloom_matches
from smelthouse.plans.layers import Layers
from smelthouse.plans.silver import repair_sales_measures
from smelthouse.quality import rules
from smelthouse.schemas import LOAD_TIME_COLUMN
from smelthouse.sources.tables import Tables
from smelthouse.storage.scratch import freeing_pins, pin
from smelthouse.storage.sizes import (
    fits_broadcast,
    is_file_scan,
    materialize_unless_small,
)
from smelthouse.storage.snapshots import UNPARTITIONED, SnapshotStore
from smelthouse.storage.splits import PartitionSpec
from smelthouse.storage.tasks import limit_task_size

TRUSTED_SALES = "trusted_sales"
QUARANTINED_SALES = "quarantined_sales"

OUTLIER_FACTOR = 10
SAMPLE_SIZE = 20


def inconsistent_orders(layers: Layers) -> DataFrame:
    """Return orders with multiple customers or order dates, or with the same product on multiple lines.

    Three exact distinct counts would shuffle every line three times, so a cheap prefilter excludes most orders first.
    """
    sales_df = layers.silver.sales.filter(F.isnotnull("sls_ord_num")).withColumn(
        "order_number", match_key("sls_ord_num")
    )
    return (
        inner_join_lookup(
            sales_df,
            Lookup.by(
                "order_number", materialize_unless_small(_find_suspect_orders(sales_df))
            ),
        )
        .groupBy("order_number")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("sls_cust_id").alias("n_customers"),
            F.count_distinct("sls_order_dt").alias("n_order_dates"),
            (F.count("sls_prd_key") - F.count_distinct(match_key("sls_prd_key"))).alias(
                "extra_lines"
            ),
        )
        .filter("n_customers > 1 OR n_order_dates > 1 OR extra_lines > 0")
    )


def _find_suspect_orders(sales_df: DataFrame) -> DataFrame:
    """Return all inconsistent orders, plus a few false positives, using fixed-size aggregates."""
    # Hash each product to one of 64 bits. If the bit count equals the product count, there are no duplicates.
    product_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.hash(match_key("sls_prd_key")), F.lit(64)),
    )
    has_collision = F.bit_count(
        F.bit_or(F.when(F.isnotnull("sls_prd_key"), product_bit))
    ) < F.count("sls_prd_key")
    conflict_conditions = [
        F.min(name) < F.max(name) for name in ("sls_cust_id", "sls_order_dt")
    ]
    return (
        sales_df.groupBy("order_number")
        .agg(any_violation(has_collision, *conflict_conditions).alias("suspect"))
        .filter("suspect")
    )


def price_outliers(layers: Layers, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below the product median, which arithmetic checks miss."""
    prices_df = layers.silver.sales.filter(
        F.isnotnull("sls_prd_key") & (F.col("sls_price") > 0)
    )
    prices_df = prices_df.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_price",
        match_key("sls_prd_key").alias("product"),
    )
    histogram_df = cumulative_histogram(prices_df, ["product"], "sls_price")
    medians_df = histogram_df.groupBy("product").agg(
        percentile("sls_price", 50).alias("median_price")
    )
    price = F.col("sls_price").cast("bigint")
    median = F.col("median_price").cast("bigint")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    joined_df = inner_join_lookup(
        prices_df, Lookup.by("product", materialize_unless_small(medians_df))
    ).drop("product")
    return joined_df.withColumn("direction", direction).filter(F.isnotnull("direction"))


def with_violations(layers: Layers) -> DataFrame:
    """Return the silver order lines with a ``faults`` column of comma-separated violations, empty for valid lines."""
    conditions = {
        "customer": F.isnull("_customer"),
        "product": F.isnull("_product"),
        "order_date": F.isnull("sls_order_dt")
        | ~rules.is_plausible_sale_date("sls_order_dt"),
        "date_order": rules.has_misordered_dates(),
        "measures": rules.has_invalid_measures(),
    }
    violations = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return (
        _with_parent_flags(layers.silver)
        .withColumn("faults", violations)
        .drop("_customer", "_product", LOAD_TIME_COLUMN)
    )


def _with_parent_flags(silver: Tables) -> DataFrame:
    """Add ``_customer`` and ``_product`` flags to the order lines: true if the parent row exists, otherwise null.

    If a parent table is too large to broadcast, orphan keys are first found among the distinct foreign keys. Only
    lines matching a Bloom filter of those keys are shuffled for the lookup. All other non-null keys have a parent.
    """
    foreign_keys = {
        "_customer": rules.sales_customer_fk(silver),
        "_product": rules.sales_product_fk(silver),
    }
    sales_df = silver.sales
    parent_lookups = [fk.presence(flag) for flag, fk in foreign_keys.items()]
    if all(fits_broadcast(lookup.entries) for lookup in parent_lookups):
        return enrich(sales_df, *parent_lookups)

    key_cols = ["sls_cust_id", "sls_prd_key"]
    distinct_keys_df = pin(
        sales_df.groupingSets([[key] for key in key_cols], *key_cols)
        .count()
        .select(*key_cols)
    )
    for flag, fk in foreign_keys.items():
        sales_df = flag_bloom_matches(
            sales_df, pin(fk.orphans(distinct_keys_df)), fk.key, flag
        )
    is_orphan_candidate = any_violation(*map(F.col, foreign_keys))
    candidates_df = pin(sales_df.filter(is_orphan_candidate).drop(*foreign_keys))
    parent_flags = {
        flag: F.when(fk.key.isNotNull(), True) for flag, fk in foreign_keys.items()
    }
    return (
        sales_df.filter(~is_orphan_candidate)
        .withColumns(parent_flags)
        .unionByName(enrich(candidates_df, *parent_lookups))
    )


def quarantine_order_lines(layers: Layers, store: SnapshotStore) -> None:
    """Overwrite the trusted and quarantined sales tables in a single pass, so each line lands in exactly one."""
    partition_spec = PartitionSpec(
        "table",
        F.when(F.col("faults") == "", TRUSTED_SALES).otherwise(QUARANTINED_SALES),
        coarse=True,
    )
    transaction = store.begin()
    # Limit task size: most rows are written by the task that reads them, which sorts all its rows by target table.
    with freeing_pins(), limit_task_size(layers.silver.sales):
        flagged_df = with_violations(layers)
        partitions = partition_spec.write(
            flagged_df, store.new_folder("screened_sales")
        )
    transaction.define(TRUSTED_SALES, flagged_df.drop("faults").schema)
    transaction.define(QUARANTINED_SALES, flagged_df.schema)
    for table, partition in partitions.items():
        transaction.attach(table, {UNPARTITIONED: partition})
    transaction.publish()


def audit_sample(layers: Layers, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Sample ``size`` repaired and ``size`` unchanged raw order lines per order month for manual review."""
    raw_df = layers.bronze.sales
    strata = ["order_month", "repaired"]
    is_repaired = any_violation(
        *[
            ~value.eqNullSafe(F.col(name))
            for name, value in repair_sales_measures().items()
        ]
    )
    sales_df = raw_df.withColumns(
        {
            "order_month": F.trunc(int_to_date(F.col("sls_order_dt")), "month"),
            "repaired": is_repaired,
        }
    )
    stratum_sizes_df = count_by(sales_df, *strata).toDF(
        "month", "changed", "stratum_size"
    )
    same_stratum = F.col("order_month").eqNullSafe(F.col("month")) & (
        F.col("repaired") == F.col("changed")
    )
    sample_fn = sample_from_files if is_file_scan(raw_df) else stratified_sample
    sample_df = sample_fn(sales_df, strata, size, seed).join(
        stratum_sizes_df, same_stratum
    )
    return sample_df.select(*strata, "stratum_size", *raw_df.columns)
