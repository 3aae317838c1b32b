"""Queries that replay a dataset through each streaming job, restarting between rounds, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smelthouse.jobs.warehouse import Warehouse
from smelthouse.plans.gold import ENRICHED_FACT_COLUMNS
from smelthouse.plans.layers import DEFAULT_RUN_TIME, read_layers
from smelthouse.schemas import FACT_SALES, SALES
from smelthouse.session import ROCKSDB_STATE_SETTINGS, changed_settings
from smelthouse.sources.archive import parse_file_number, read_archive
from smelthouse.sources.tables import read_raw_tables
from smelthouse.storage.scratch import new_scratch_folder
from smelthouse.storage.snapshots import SnapshotStore
from smelthouse.streaming import customers, sales
from smelthouse.streaming.arrivals import (
    run_available_now,
    replay_archive,
    replay_table,
)
from smelthouse.streaming.ingest import StreamedBronze
from smelthouse.streaming.sinks import FileSink
from smelthouse.streaming.warehouse import ingest_new_files


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV files into bronze and return the loaded and rejected row counts per file."""
    bronze = StreamedBronze(new_scratch_folder(spark, "bronze"))
    round_expr = F.pmod("file_no", F.lit(2))
    replay_archive(
        read_archive(spark, data_dir),
        round_expr,
        lambda delivery: run_available_now(*bronze.ingest(delivery)),
    )
    file_no = parse_file_number("source_file").alias("file_no")
    return bronze.lines_per_file().select(
        "feed", file_no, "rows_loaded", "rows_rejected"
    )


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived sales, other CRM and ERP files in that order, and return the final published fact table."""
    warehouse = Warehouse.temporary(spark)
    round_expr = (
        F.when(F.col("feed") == SALES, 0)
        .when(F.col("feed").startswith("crm_"), 1)
        .otherwise(2)
    )
    replay_archive(
        read_archive(spark, data_dir),
        round_expr,
        lambda delivery: ingest_new_files(delivery, warehouse, DEFAULT_RUN_TIME),
    )
    return warehouse.star().sales(*ENRICHED_FACT_COLUMNS)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed customer records and return the latest record for each customer."""
    raw_customers = read_raw_tables(spark, data_dir).customers
    store = SnapshotStore.temporary(spark)
    replay_table(
        raw_customers,
        lambda stream_df: customers.upsert_latest_customers(stream_df, store),
    )
    return customers.read_latest_customers(store)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines into a fact table, looking up surrogate keys in prebuilt dimensions."""
    layers = read_layers(spark, data_dir)
    store = SnapshotStore.temporary(spark)
    star = layers.star
    replay_table(
        layers.bronze.sales,
        lambda stream_df: sales.append_facts(
            stream_df, star.customers, star.products, store
        ),
    )
    return store.read(FACT_SALES)


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines into a cleaned table, deduplicating on their raw values."""
    raw_sales = read_raw_tables(spark, data_dir).sales
    sink = FileSink(new_scratch_folder(spark, "sales"))
    with changed_settings(spark, ROCKSDB_STATE_SETTINGS):
        replay_table(
            raw_sales,
            lambda stream_df: sales.append_deduplicated_sales(stream_df, sink),
        )
    return sales.read_deduplicated_sales(sink)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed order lines into totals per order date."""
    raw_sales = read_raw_tables(spark, data_dir).sales
    store = SnapshotStore.temporary(spark)
    replay_table(
        raw_sales, lambda stream_df: sales.maintain_daily_totals(stream_df, store)
    )
    return store.read(sales.DAILY_SALES)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines through the six sales checks and return the violation count and rate per check."""
    layers = read_layers(spark, data_dir)
    store = SnapshotStore.temporary(spark)
    replay_table(
        layers.bronze.sales,
        lambda stream_df: sales.monitor_quality(stream_df, layers.silver, store),
    )
    return sales.read_violation_rates(store)
