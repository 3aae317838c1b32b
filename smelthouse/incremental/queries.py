"""Queries that run each merge on a temporary store: load the typed extracts, then apply the archived delivery."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from smelthouse.frames import union_with_label
from smelthouse.incremental import customers, erp, keys, products, sales
from smelthouse.jobs.bronze import load_bronze_from_extracts
from smelthouse.jobs.gold import publish_gold
from smelthouse.jobs.runs import LoadFailed, start_run
from smelthouse.jobs.silver import load_silver
from smelthouse.jobs.warehouse import Warehouse
from smelthouse.plans.gold import ENRICHED_FACT_COLUMNS
from smelthouse.plans.layers import DEFAULT_RUN_TIME, read_layers
from smelthouse.plans.silver import build_silver_layer
from smelthouse.schemas import CUSTOMERS, LOAD_TIME_COLUMN, PRODUCTS, SALES
from smelthouse.sources.archive import (
    ARCHIVE,
    parse_archived_rows,
    read_archive,
    unpack_archive,
)
from smelthouse.sources.tables import Tables, read_raw_tables
from smelthouse.storage.scratch import new_scratch_folder
from smelthouse.storage.snapshots import SnapshotStore


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return the customer table, with each row marked as inserted, updated or kept."""
    store = SnapshotStore.temporary(spark)
    customers.store_customers(store, read_raw_tables(spark, data_dir).customers)
    customers.upsert_customers(
        store, parse_archived_rows(read_archive(spark, data_dir), CUSTOMERS)
    )
    return customers.read_customers(store)


def product_version_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history after merging incoming versions and end-dating those they supersede."""
    store = SnapshotStore.temporary(spark)
    products.store_products(store, read_raw_tables(spark, data_dir).products)
    products.merge_versions(
        store, parse_archived_rows(read_archive(spark, data_dir), PRODUCTS), ARCHIVE
    )
    return store.read(products.PRODUCTS_TABLE)


def sales_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines after upserting the delivery by order number."""
    store = SnapshotStore.temporary(spark)
    sales.store_sales(store, read_raw_tables(spark, data_dir).sales)
    sales.upsert_orders(
        store, parse_archived_rows(read_archive(spark, data_dir), SALES), ARCHIVE
    )
    return store.read(sales.SALES_TABLE)


def erp_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three cleaned ERP tables after upserting the delivery by id."""
    store = SnapshotStore.temporary(spark)
    archive = read_archive(spark, data_dir)
    erp.store_erp(store, read_layers(spark, data_dir).silver)
    erp.upsert_erp(
        store,
        build_silver_layer(
            Tables(lambda feed: parse_archived_rows(archive, feed)), DEFAULT_RUN_TIME
        ),
        ARCHIVE,
    )
    tables = {
        feed: store.read(feed).withColumnRenamed(key, "id").drop(LOAD_TIME_COLUMN)
        for feed, key in erp.ERP_IDS.items()
    }
    return union_with_label("table_name", tables)


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer key map after assigning the next surrogate keys to new customers."""
    return keys.read_key_map(
        _extended_key_map(spark, data_dir, read_layers(spark, data_dir).star.customers)
    )


def late_customer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving customers and return the fact rows that previously had no customer key."""
    layers = read_layers(spark, data_dir)
    store = _extended_key_map(spark, data_dir, layers.star.customers)
    keys.store_fact(store, layers)
    return keys.backfill_customer_keys(store).select(
        "order_number",
        "product_key",
        "customer_id",
        "customer_key",
        "order_date",
        "sales_amount",
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, with an inclusive validity range for each version."""
    return customers.customer_versions(read_raw_tables(spark, data_dir).customers)


def _extended_key_map(
    spark: SparkSession, data_dir: str, dim_customers: DataFrame
) -> SnapshotStore:
    store = SnapshotStore.temporary(spark)
    keys.store_key_map(store, dim_customers)
    keys.extend_key_map(
        store, parse_archived_rows(read_archive(spark, data_dir), CUSTOMERS)
    )
    return store
