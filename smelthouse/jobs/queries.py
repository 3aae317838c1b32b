"""Queries that run each load job on a temporary warehouse and return the state visible to readers afterwards.

``data_dir`` holds the typed extracts delivered so far, and the next delivery as an archive of CSV lines.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smelthouse.frames import empty_table, union_all
from smelthouse.functions.dates import time_literal
from smelthouse.functions.money import total
from smelthouse.jobs import bronze, gold, silver
from smelthouse.jobs.refresh import refresh
from smelthouse.jobs.runs import LoadFailed, RunStopped, start_run
from smelthouse.jobs.warehouse import Layer, Warehouse
from smelthouse.plans.gold import ENRICHED_FACT_COLUMNS
from smelthouse.plans.layers import DEFAULT_RUN_TIME
from smelthouse.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    FACT_SALES,
    FEEDS,
    GOLD_SCHEMAS,
    LOAD_TIME_COLUMN,
    PRODUCTS,
    SALES,
)
from smelthouse.sources.archive import (
    get_archived_data_lines,
    parse_archived_rows,
    read_archive,
    unpack_archive,
)
from smelthouse.sources.csv_feeds import parse_lines
from smelthouse.sources.deliveries import REJECTED_LINES, Delivery
from smelthouse.sources.tables import read_raw_tables
from smelthouse.storage.scratch import new_scratch_folder
from smelthouse.storage.snapshots import SnapshotStore

NEXT_DAY = DEFAULT_RUN_TIME + timedelta(days=1)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse from the archived delivery and return the published fact with five dimension attributes.

    If a load fails, the error is logged, nothing is published and the result is empty.
    """
    warehouse = Warehouse.temporary(spark)
    try:
        refresh(
            _unpack_delivery(read_archive(spark, data_dir)).folder.path,
            warehouse,
            DEFAULT_RUN_TIME,
        )
    except LoadFailed:
        fields = {
            field.name: field for schema in GOLD_SCHEMAS.values() for field in schema
        }
        return empty_table(
            spark, StructType([fields[name] for name in ENRICHED_FACT_COLUMNS])
        )
    return warehouse.star().sales(*ENRICHED_FACT_COLUMNS)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up, load and reset a warehouse. Return each table's columns and its row counts before and after the reset."""
    warehouse = Warehouse.temporary(spark)
    warehouse.setup()
    with start_run(warehouse, DEFAULT_RUN_TIME) as run:
        bronze.load_bronze_from_extracts(run, read_raw_tables(spark, data_dir))
        silver.load_silver(run)
    layers = (warehouse.bronze, warehouse.silver)
    loaded_counts = union_all(
        _table_sizes(layer, "rows_filled") for layer in layers
    ).drop("column_names")
    warehouse.setup(reset=True)
    reset_counts = union_all(
        _table_sizes(layer, "rows_after_reset") for layer in layers
    )
    joined = loaded_counts.join(reset_counts, ["layer", "table_name"])
    return joined.select(
        "layer", "table_name", "column_names", "rows_filled", "rows_after_reset"
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived delivery into bronze and return each feed's status and counts."""
    warehouse = Warehouse.temporary(spark)
    delivery = _unpack_delivery(read_archive(spark, data_dir))
    with suppress(LoadFailed), start_run(warehouse, DEFAULT_RUN_TIME) as run:
        bronze.load_bronze(run, delivery)
    loads = _latest_table_loads(warehouse).withColumnRenamed(
        "rows_written", "rows_loaded"
    )
    return loads.select(
        "table_name", "load_order", "status", "n_files", "rows_loaded", "rows_rejected"
    )


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed archived lines with their reject reasons, without loading bronze."""
    lines = get_archived_data_lines(read_archive(spark, data_dir))
    parsed_feeds = [
        parse_lines(lines.filter(F.col("feed") == feed), BRONZE_SCHEMAS[feed])
        for feed in FEEDS
    ]
    parsed_lines = union_all(
        df.select("feed", "file_no", "line_text", "reason") for df in parsed_feeds
    )
    quarantine = SnapshotStore.temporary(spark).replace(
        REJECTED_LINES, parsed_lines.filter(F.isnotnull("reason"))
    )
    return quarantine.read(REJECTED_LINES)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze customer table after overwriting it with the archived delivery."""
    return _reload_bronze_feed(spark, data_dir, CUSTOMERS)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze sales table after overwriting it with the archived delivery."""
    return _reload_bronze_feed(spark, data_dir, SALES)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from the typed extracts and return per-table counts of rows read, rows written and null cells."""
    warehouse = Warehouse.temporary(spark)
    with start_run(warehouse, DEFAULT_RUN_TIME) as run:
        silver.load_silver(run, read_raw_tables(spark, data_dir))
    loads = _latest_table_loads(warehouse).withColumnRenamed("run_time", "load_time")
    return loads.select(
        "table_name",
        "load_order",
        "rows_read",
        "rows_written",
        "null_cells",
        "load_time",
    )


def load_silver_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, rerun a day later with strict dates, and return the rerun's status and the state visible to readers."""
    warehouse = Warehouse.temporary(spark)
    raw = read_raw_tables(spark, data_dir)
    with start_run(warehouse, DEFAULT_RUN_TIME) as run:
        silver.load_silver(run, raw)
    with suppress(LoadFailed), start_run(warehouse, NEXT_DAY) as run:
        silver.load_silver(run, raw, strict_dates=True)
    loads = _latest_table_loads(warehouse).join(
        _table_sizes(warehouse.silver, "visible_rows"), "table_name"
    )
    visible_load_time = time_literal(warehouse.silver.run_time()).alias(
        "visible_load_time"
    )
    return loads.select(
        "table_name",
        "load_order",
        "status",
        "error_message",
        visible_load_time,
        "visible_rows",
    )


def silver_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived order lines to silver sales and return line counts and revenue per load and order month."""
    store = SnapshotStore.temporary(spark)
    silver.append_sales(
        store, read_raw_tables(spark, data_dir).sales, DEFAULT_RUN_TIME, "extracts"
    )
    silver.append_sales(
        store,
        parse_archived_rows(read_archive(spark, data_dir), SALES),
        NEXT_DAY,
        "archive",
    )
    return (
        store.read(SALES)
        .groupBy(
            LOAD_TIME_COLUMN, F.trunc("sls_order_dt", "month").alias("order_month")
        )
        .agg(F.count("*").alias("n_lines"), total("sls_sales").alias("sales_amount"))
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema of the typed extracts under its SQL names, and return its data catalog."""
    return gold.data_catalog(_build_published_warehouse(spark, data_dir).gold)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh partway through silver and restart it. Return gold totals before, between and after the runs."""
    warehouse = _build_published_warehouse(spark, data_dir)
    source = _unpack_delivery(read_archive(spark, data_dir)).folder.path
    initial_totals = _gold_totals(warehouse, "before")
    with suppress(RunStopped, LoadFailed):
        refresh(
            source,
            warehouse,
            DEFAULT_RUN_TIME,
            stop_after=lambda *step: step == ("silver", PRODUCTS),
        )
    totals_after_stop = _gold_totals(warehouse, "stopped")
    with suppress(LoadFailed):
        refresh(source, warehouse, DEFAULT_RUN_TIME)
    return union_all(
        [initial_totals, totals_after_stop, _gold_totals(warehouse, "restarted")]
    )


def _unpack_delivery(archive: DataFrame) -> Delivery:
    return unpack_archive(archive, new_scratch_folder(archive.sparkSession, "delivery"))


def _build_published_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with start_run(warehouse, DEFAULT_RUN_TIME) as run:
        silver.load_silver(run, read_raw_tables(spark, data_dir))
        gold.publish_gold(run)
    return warehouse


def _reload_bronze_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    delivery = _unpack_delivery(
        read_archive(spark, data_dir).filter(F.col("feed") == feed)
    )
    with start_run(warehouse, DEFAULT_RUN_TIME) as run:
        bronze.load_bronze_from_extracts(run, read_raw_tables(spark, data_dir), [feed])
        bronze.load_bronze(run, delivery, [feed], max_rejects=None, allow_missing=True)
    return warehouse.bronze.read(feed)


def _latest_table_loads(warehouse: Warehouse) -> DataFrame:
    return warehouse.log.read().filter(
        (F.col("attempt") == warehouse.log.last_attempt()) & F.isnotnull("table_name")
    )


def _table_sizes(layer: Layer, count_column: str) -> DataFrame:
    """Return each table's column names and row count, using the snapshot current at call time."""
    snapshot = layer.current()
    return union_all(
        snapshot.read(table).agg(
            F.lit(layer.name).alias("layer"),
            F.lit(table).alias("table_name"),
            F.lit(",".join(metadata.schema.names)).alias("column_names"),
            F.count("*").alias(count_column),
        )
        for table, metadata in snapshot.tables.items()
    )


def _gold_totals(warehouse: Warehouse, phase: str) -> DataFrame:
    """Return row counts and revenue for the gold tables, using the snapshot current at call time."""
    snapshot = warehouse.gold.current()
    return union_all(
        snapshot.read(table).agg(
            F.lit(phase).alias("phase"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("n_rows"),
            *(
                [total("sales_amount").alias("sales_amount")]
                if table == FACT_SALES
                else []
            ),
        )
        for table in GOLD_SCHEMAS
    )
