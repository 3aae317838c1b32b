"""Entry points for running data quality checks and audits on a directory of typed extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smelthouse.plans.layers import read_layers
from smelthouse.quality import (
    checks,
    deliveries,
    order_lines,
    reconciliation,
    scorecards,
    star,
)
from smelthouse.quality.profile import profile_columns
from smelthouse.sources.archive import (
    archived_lines,
    parse_archived_tables,
    read_archive,
)
from smelthouse.sources.deliveries import parse_feeds
from smelthouse.sources.tables import read_raw_tables
from smelthouse.storage.snapshots import SnapshotStore


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 pass/fail checks, store their findings, and return one row per check."""
    return scorecards.run_checks(
        read_layers(spark, data_dir), SnapshotStore.temporary(spark)
    )


def quality_report_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the silver tables against eight rules and return one row per rule."""
    return scorecards.recheck_silver(read_layers(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate keys in the raw master tables."""
    return checks.keys(read_layers(spark, data_dir))


def check_padded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw names, codes and keys with leading or trailing spaces."""
    return checks.padded_text(read_layers(spark, data_dir))


def check_padded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category rows with leading or trailing spaces in any field."""
    return checks.padded_categories(read_layers(spark, data_dir))


def check_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions with a null or negative cost."""
    return checks.product_costs(read_layers(spark, data_dir))


def check_product_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions whose end date precedes their start date."""
    return checks.product_dates(read_layers(spark, data_dir))


def check_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines with an invalid or out-of-range ``yyyyMMdd`` order date, with the reason."""
    return checks.order_dates(read_layers(spark, data_dir))


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines whose ship date or due date precedes the order date."""
    return checks.sales_date_order(read_layers(spark, data_dir))


def check_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales measures that are null, non-positive or violate amount = quantity * price."""
    return checks.sales_measures(read_layers(spark, data_dir))


def check_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw birthdates before 1925 or after the run date."""
    return checks.birthdates(read_layers(spark, data_dir))


def check_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for marital status, CRM gender, product line and maintenance flag."""
    return checks.code_domains(read_layers(spark, data_dir))


def check_code_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for raw ERP genders and countries, with their standardized values."""
    return checks.code_mappings(read_layers(spark, data_dir))


def check_sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines that reference an unknown customer."""
    return checks.sales_customers(read_layers(spark, data_dir))


def check_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines that reference an unknown product."""
    return checks.sales_products(read_layers(spark, data_dir))


def check_erp_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP rows whose cleaned ID matches no CRM customer number."""
    return checks.erp_customers(read_layers(spark, data_dir))


def check_references_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans per foreign key, alongside the count that ``NOT IN`` gives under three-valued logic."""
    return checks.references_null_aware(read_layers(spark, data_dir))


def check_customer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that fan out to multiple dimension rows because of duplicate ERP customer numbers."""
    return checks.customer_fanout(read_layers(spark, data_dir))


def check_product_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product numbers that fan out to multiple dimension rows."""
    return checks.product_fanout(read_layers(spark, data_dir))


def check_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gender matches and conflicts between the CRM and ERP, and show which source takes precedence."""
    return checks.gender_sources(read_layers(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line counts and revenue per order month across bronze, silver and gold."""
    return reconciliation.monthly_totals(read_layers(spark, data_dir))


def sales_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of amount and price repairs for each type of invalid order line."""
    return reconciliation.repair_impact(read_layers(spark, data_dir))


def dropped_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer records excluded from silver, with the reason."""
    return reconciliation.dropped_customer_records(read_layers(spark, data_dir))


def product_end_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose source end date differs from the one derived from the next version."""
    return reconciliation.end_date_changes(read_layers(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer numbers by which of the three customer feeds contain them."""
    return reconciliation.source_coverage(read_layers(spark, data_dir))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category codes used by products with the ERP category list."""
    return reconciliation.category_coverage(read_layers(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null and distinct counts, min and max values, and string length."""
    return profile_columns(read_raw_tables(spark, data_dir))


def order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting customers or order dates, or with duplicate products."""
    return order_lines.inconsistent_orders(read_layers(spark, data_dir))


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver order lines into trusted and quarantined tables, and return the latter with their violations."""
    store = SnapshotStore.temporary(spark)
    order_lines.quarantine_order_lines(read_layers(spark, data_dir), store)
    return store.read(order_lines.QUARANTINED_SALES)


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced at least ten times, or at most a tenth of, their product's median."""
    return order_lines.price_outliers(read_layers(spark, data_dir))


def sales_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 repaired and 20 unchanged raw order lines per month."""
    return order_lines.audit_sample(read_layers(spark, data_dir))


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension's surrogate keys run 1..N and that the fact table references only existing keys."""
    return star.integrity(read_layers(spark, data_dir))


def double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra fact rows and revenue caused by each duplicate customer ID or product number."""
    return star.double_counted_sales(read_layers(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rates of nulls, padding and sales rule violations between the archived delivery and the extracts."""
    archive = read_archive(spark, data_dir)
    return deliveries.detect_drift(
        read_raw_tables(spark, data_dir),
        *parse_feeds(spark, partial(archived_lines, archive)),
    )


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per table that a full refresh from the archived delivery would keep, remove and add."""
    return deliveries.compute_refresh_impact(
        read_raw_tables(spark, data_dir),
        parse_archived_tables(read_archive(spark, data_dir)),
    )
