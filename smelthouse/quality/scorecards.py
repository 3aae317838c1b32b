"""Data quality scorecards with one pass/fail row per check."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.concurrency import map_jobs
from smelthouse.frames import explode_entries, empty_table, observe_metrics, union_all
from smelthouse.functions.faults import any_violation, negative_or_null, out_of_order
from smelthouse.functions.money import total
from smelthouse.functions.text import is_padded
from smelthouse.operators.checks import count_violations, count_rows_per_key
from smelthouse.operators.joins import enrich
from smelthouse.plans.layers import Layers
from smelthouse.quality import checks, rules
from smelthouse.schemas import SALES, SILVER_SCHEMAS
from smelthouse.sources.tables import Tables
from smelthouse.storage.scratch import pin, release_materialized
from smelthouse.storage.snapshots import SnapshotStore

# Checks that pass when they return no rows. The others in the checks module are informational, for manual review.
PASS_OR_FAIL_CHECKS = {
    "check_keys": checks.keys,
    "check_padded_text": checks.padded_text,
    "check_padded_categories": checks.padded_categories,
    "check_product_costs": checks.product_costs,
    "check_product_dates": checks.product_dates,
    "check_order_dates": checks.order_dates,
    "check_sales_date_order": checks.sales_date_order,
    "check_sales_measures": checks.sales_measures,
    "check_birthdates": checks.birthdates,
    "check_sales_customers": checks.sales_customers,
    "check_sales_products": checks.sales_products,
    "check_erp_customers": checks.erp_customers,
    "check_customer_fanout": checks.customer_fanout,
    "check_product_fanout": checks.product_fanout,
}


def run_checks(layers: Layers, findings_store: SnapshotStore) -> DataFrame:
    """Run all pass/fail checks concurrently and count their findings.

    Each check's failing rows are published to ``findings_store`` in a table named after the check. The order lines
    are scanned twice: once for all row-level rules, and once (key columns only) for both orphan checks. Each of
    these checks then processes only the order lines that violate it.
    """
    transaction = findings_store.begin()
    spark = findings_store.spark
    sales_df = layers.bronze.sales
    row_conditions = rules.order_line_violation_conditions()
    orphan_conditions = rules.orphan_conditions()

    def run_check(name: str, input_layers: Layers = layers) -> tuple[str, int]:
        findings_df, observation = observe_metrics(
            PASS_OR_FAIL_CHECKS[name](input_layers), n=F.count("*")
        )
        transaction.replace(name, findings_df)
        return name, observation.get["n"]

    def run_with_shared_scan(
        df: DataFrame, conditions: Mapping[str, Column]
    ) -> list[tuple[str, int]]:
        invalid_df = pin(df.filter(any_violation(*conditions.values())))
        results = map_jobs(
            spark,
            lambda name: run_check(
                name, _with_violating_lines(layers, invalid_df.filter(conditions[name]))
            ),
            conditions,
        )
        release_materialized(invalid_df)
        return results

    keys_df = sales_df.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    check_groups = [
        lambda: run_with_shared_scan(sales_df, row_conditions),
        lambda: run_with_shared_scan(
            enrich(keys_df, *rules.build_sales_parent_lookups(layers.silver)),
            orphan_conditions,
        ),
        lambda: map_jobs(
            spark,
            run_check,
            [
                name
                for name in PASS_OR_FAIL_CHECKS
                if name not in row_conditions | orphan_conditions
            ],
        ),
    ]
    counts_by_check = dict(
        chain(*map_jobs(spark, lambda run_group: run_group(), check_groups))
    )
    ordered_counts = [(name, counts_by_check[name]) for name in PASS_OR_FAIL_CHECKS]
    transaction.publish(run_time=layers.run_time.isoformat())
    scorecard = {
        name: {"n_findings": F.lit(n).cast("bigint"), "passed": F.lit(n == 0)}
        for name, n in ordered_counts
    }
    return spark.range(1, numPartitions=1).select(
        explode_entries("check_name", scorecard)
    )


def _with_violating_lines(layers: Layers, invalid_df: DataFrame) -> Layers:
    """Return layers with ``invalid_df`` as bronze sales. Silver is empty because orphans are already identified."""
    bronze = Tables(lambda feed: invalid_df if feed == SALES else layers.bronze[feed])
    return replace(
        layers,
        bronze=bronze,
        silver=Tables(
            lambda feed: empty_table(invalid_df.sparkSession, SILVER_SCHEMAS[feed])
        ),
    )


def recheck_silver(layers: Layers) -> DataFrame:
    """Count the violations that remain in silver after cleaning. All row-level rules for a table share one scan."""
    silver = layers.silver
    is_invalid_id = F.isnull("cst_id") | (F.col("n_rows") > 1)
    id_check_df = count_rows_per_key(silver.customers, "cst_id").agg(
        F.lit("customer_id").alias("check_name"),
        total("n_rows").alias("n_rows"),
        total(F.when(is_invalid_id, F.col("n_rows"))).alias("n_violations"),
    )
    customer_rules = {
        "customer_names": any_violation(
            is_padded(F.col("cst_firstname")), is_padded(F.col("cst_lastname"))
        )
    }
    product_rules = {
        "product_cost": negative_or_null(F.col("prd_cost")),
        "product_dates": out_of_order(F.col("prd_start_dt"), F.col("prd_end_dt")),
    }
    sales_rules = {
        "order_date": ~rules.is_plausible_sale_date("sls_order_dt"),
        "date_order": rules.has_misordered_dates(),
        "sales_measures": rules.has_invalid_measures(),
    }
    results = [
        id_check_df,
        count_violations(silver.customers, customer_rules),
        count_violations(silver.products, product_rules),
        count_violations(silver.sales, sales_rules),
        count_violations(
            silver.demographics,
            {"birthdate": rules.birthdate_violation(layers.today).isNotNull()},
        ),
    ]
    return union_all(results).withColumn("passed", F.col("n_violations") == 0)
