"""End-to-end tests for the CSV-to-star-schema load jobs, including failures, interruptions and restarts."""

from __future__ import annotations

import shutil
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from smelthouse.jobs import queries
from smelthouse.jobs.bronze import RejectLimitExceeded
from smelthouse.jobs.refresh import refresh
from smelthouse.jobs.runs import LoadFailed, RunStopped
from smelthouse.jobs.silver import append_sales
from smelthouse.jobs.warehouse import Warehouse
from smelthouse.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    FEEDS,
    GOLD_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from smelthouse.sources.deliveries import REJECTED_LINES
from tests.datasets import (
    CLEAN_FEEDS,
    csv_line,
    write_csv,
    write_delivery,
    write_tables,
)
from tests.support import to_multiset, create_duckdb_connection

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)
ONE_SALE = CLEAN_FEEDS[SALES][:1]
INVALID_DATE_SALE = ("ON9", "TENT-1", 1, 20230231, 20230302, 20230315, 5, 1, 5)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"t{uuid.uuid4().hex}_")


@pytest.fixture(scope="module")
def after_monday(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("original")
    refresh(
        write_delivery(base_dir / "monday"),
        Warehouse(spark, str(base_dir / "warehouse"), "original_"),
        MONDAY,
    )
    return base_dir


@pytest.fixture
def loaded(after_monday, warehouse, tmp_path) -> Warehouse:
    """Return a copy of a refreshed warehouse. Using a copy also verifies that its directory is relocatable."""
    shutil.copytree(after_monday, tmp_path, dirs_exist_ok=True)
    warehouse.register()
    return warehouse


def read_catalog_table(layer, table_name: str):
    return layer.spark.table(layer.namespace.qualified(table_name))


def get_latest_load_statuses(warehouse: Warehouse, layer: str) -> list[str]:
    """Return the latest attempt's status for each table in a layer, followed by the layer's overall status."""
    entries = warehouse.log.entries(warehouse.log.last_attempt())
    return [entry["status"] for entry in entries if entry.get("layer") == layer]


def test_refresh_publishes_star_schema_and_is_idempotent(loaded, tmp_path):
    def collect_tables():
        layers = (loaded.bronze, loaded.silver, loaded.gold)
        return {
            (layer.name, table): to_multiset(read_catalog_table(layer, table))
            for layer in layers
            for table in layer.declared
        }

    initial_tables = collect_tables()
    assert initial_tables["gold", "dim_customers"] == to_multiset(
        [
            (
                1,
                1,
                "KD1",
                "Ada",
                "Quill",
                "Germany",
                "Married",
                "Female",
                date(1980, 5, 5),
                date(2023, 1, 5),
            ),
            (
                2,
                2,
                "KD2",
                "Bo",
                "Marsh",
                "Norway",
                "Single",
                "Male",
                date(1990, 6, 6),
                date(2023, 2, 6),
            ),
        ]
    )
    assert to_multiset(
        loaded.star().sales("order_number", "product_id", "country", "sales_amount")
    ) == to_multiset(
        [
            ("ON1", 11, "Germany", 100),
            ("ON2", 11, "Norway", 240),
            ("ON3", 11, "Norway", 120),
        ]
    )
    assert set(loaded.gold.current().folders("fact_sales")) == {"2022", "2023"}
    log_entries = loaded.log.read().collect()
    assert len(log_entries) == 6 + 6 + 3 + 3 + 1
    assert all(
        entry.status == "loaded" and entry.seconds > 0 and entry.run_time == MONDAY
        for entry in log_entries
    )

    refresh(str(tmp_path / "monday"), loaded, MONDAY)
    assert collect_tables() == initial_tables
    assert set(get_latest_load_statuses(loaded, "silver")) == {"loaded"}


def test_failures_abort_run_and_preserve_existing_tables(loaded, tmp_path):
    source_dir = write_delivery(
        tmp_path / "tuesday", **{CUSTOMERS: [], SALES: [INVALID_DATE_SALE]}
    )
    write_csv(Path(source_dir) / PRODUCTS / "broken.csv", ["made-up damage"] * 11)
    with pytest.raises(LoadFailed, match="broken.csv has 11 rejected lines"):
        refresh(source_dir, loaded, TUESDAY)
    assert get_latest_load_statuses(loaded, "bronze") == [
        "loaded",
        "failed",
        *["skipped"] * 4,
        "failed",
    ]
    assert get_latest_load_statuses(loaded, "silver") == []
    assert read_catalog_table(loaded.bronze, CUSTOMERS).count() == 2
    assert to_multiset(loaded.bronze.read(REJECTED_LINES)) == {
        (PRODUCTS, "broken.csv", "made-up damage", "field_count"): 11
    }

    with pytest.raises(LoadFailed, match="20230231"):
        refresh(source_dir, loaded, TUESDAY, max_rejects=11, strict_dates=True)
    assert get_latest_load_statuses(loaded, "silver") == [
        "loaded",
        "loaded",
        "failed",
        *["skipped"] * 3,
        "failed",
    ]
    failed_entry = (
        loaded.log.read()
        .filter(f"layer = 'silver' AND table_name = '{SALES}' AND status = 'failed'")
        .first()
    )
    assert (failed_entry.error_code, failed_entry.sql_state) == (
        "USER_RAISED_EXCEPTION",
        "P0001",
    )
    assert loaded.silver.run_time() == MONDAY
    assert read_catalog_table(loaded.silver, CUSTOMERS).count() == 2
    assert read_catalog_table(loaded.gold, "fact_sales").count() == 3


def test_reject_limit_applies_per_file(warehouse, tmp_path):
    source_dir = write_delivery(tmp_path / "delivery")
    for filename in ("a.csv", "b.csv"):
        write_csv(Path(source_dir) / SALES / filename, ["made-up damage"] * 10)
    refresh(source_dir, warehouse, MONDAY, layers=["bronze"])
    assert (
        warehouse.bronze.read(SALES).count(),
        warehouse.bronze.read(REJECTED_LINES).count(),
    ) == (3, 20)


def test_first_malformed_feed_in_load_order_is_reported(warehouse, tmp_path):
    source_dir = write_delivery(
        tmp_path / "delivery", **dict.fromkeys(FEEDS[2:], [("made-up damage",)] * 11)
    )
    with pytest.raises(RejectLimitExceeded, match=SALES):
        refresh(source_dir, warehouse, MONDAY)
    assert get_latest_load_statuses(warehouse, "bronze") == [
        "loaded",
        "loaded",
        "failed",
        *["skipped"] * 3,
        "failed",
    ]
    assert to_multiset(warehouse.bronze.read(REJECTED_LINES).select("feed")) == {
        (SALES,): 11
    }


def test_missing_feed_fails_load(warehouse, tmp_path):
    write_csv(tmp_path / "delivery" / CUSTOMERS / "export.csv", [])
    with pytest.raises(LoadFailed, match=f"no file in .*{PRODUCTS}") as exc_info:
        refresh(str(tmp_path / "delivery"), warehouse, MONDAY)
    assert exc_info.value.code == "FEED_MISSING"
    assert warehouse.bronze.current().tables == {}


def test_restart_reuses_completed_tables_unless_input_changed(spark, loaded, tmp_path):
    source_dir = write_delivery(tmp_path / "tuesday", **{SALES: ONE_SALE})
    with pytest.raises(RunStopped):
        refresh(
            source_dir,
            loaded,
            TUESDAY,
            stop_after=lambda layer, table: table == "dim_products",
        )
    assert get_latest_load_statuses(loaded, "gold") == ["loaded", "loaded", "stopped"]
    assert read_catalog_table(loaded.gold, "fact_sales").count() == 3

    write_csv(
        Path(source_dir) / LOCATIONS / "export.csv", [csv_line(("KD-1", "Chile"))]
    )
    reopened = Warehouse(
        spark, loaded.root.path, loaded.gold.namespace.name.removesuffix("gold")
    )
    refresh(source_dir, reopened, TUESDAY)

    expected = ["loaded" if feed == LOCATIONS else "resumed" for feed in FEEDS] + [
        "loaded"
    ]
    assert (
        get_latest_load_statuses(reopened, "bronze")
        == get_latest_load_statuses(reopened, "silver")
        == expected
    )
    assert to_multiset(reopened.star().sales("order_number", "country")) == to_multiset(
        [("ON1", "Chile")]
    )


def test_setup_preserves_data_and_reset_clears_only_target_warehouse(
    spark, loaded, tmp_path
):
    other_warehouse = Warehouse(
        spark, str(tmp_path / "neighbour"), f"n{uuid.uuid4().hex}_"
    )
    other_warehouse.setup()
    append_sales(
        other_warehouse.silver,
        spark.createDataFrame(ONE_SALE, BRONZE_SCHEMAS[SALES]),
        MONDAY,
        "first",
    )

    loaded.setup()
    assert read_catalog_table(loaded.silver, SALES).count() == 3

    loaded.setup(reset=True)
    assert (
        read_catalog_table(loaded.silver, SALES).count()
        == read_catalog_table(loaded.bronze, CUSTOMERS).count()
        == 0
    )
    assert not spark.catalog.tableExists(loaded.gold.namespace.qualified("fact_sales"))
    assert read_catalog_table(other_warehouse.silver, SALES).count() == 1


def test_append_adds_rows_and_is_idempotent_per_batch(spark, warehouse):
    sales_df = spark.createDataFrame(ONE_SALE, BRONZE_SCHEMAS[SALES])
    append_sales(warehouse.silver, sales_df, MONDAY, "first")
    for _ in range(2):
        append_sales(
            warehouse.silver,
            sales_df.select(*reversed(sales_df.columns)),
            TUESDAY,
            "second",
        )
    result_df = read_catalog_table(warehouse.silver, SALES).select(
        "sls_ord_num", "dwh_create_date"
    )
    assert to_multiset(result_df) == to_multiset([("ON1", MONDAY), ("ON1", TUESDAY)])


def test_setup_query_lists_all_bronze_and_silver_tables(spark, tmp_path):
    feeds = CLEAN_FEEDS | {CUSTOMERS: CLEAN_FEEDS[CUSTOMERS] * 2}
    assert to_multiset(
        queries.warehouse_setup(spark, write_tables(tmp_path, **feeds))
    ) == to_multiset(
        (layer, feed, ",".join(schemas[feed].names), len(rows[feed]), 0)
        for layer, schemas, rows in (
            ("bronze", BRONZE_SCHEMAS, feeds),
            ("silver", SILVER_SCHEMAS, CLEAN_FEEDS),
        )
        for feed in FEEDS
    )


@pytest.mark.parametrize(
    ("sales", "outcomes", "visible_day"),
    [
        (ONE_SALE, ["loaded"] * 6, 2),
        ([INVALID_DATE_SALE], ["loaded", "loaded", "failed", *["skipped"] * 3], 1),
    ],
    ids=["sound", "impossible date"],
)
def test_strict_reload_is_atomic(spark, tmp_path, sales, outcomes, visible_day):
    feeds = CLEAN_FEEDS | {SALES: sales}
    report = (
        queries.load_silver_failure(spark, write_tables(tmp_path, **feeds))
        .orderBy("load_order")
        .collect()
    )

    assert [(row.table_name, row.status) for row in report] == list(
        zip(FEEDS, outcomes, strict=True)
    )
    assert all(
        (row.error_message is not None) == (row.status == "failed") for row in report
    )
    assert {row.visible_load_time for row in report} == {datetime(2025, 1, visible_day)}
    assert [row.visible_rows for row in report] == [len(feeds[feed]) for feed in FEEDS]


def test_data_catalog_describes_every_published_column(spark, small_dir):
    catalog_df = queries.publish_gold(spark, small_dir)
    duckdb_conn = create_duckdb_connection(small_dir, *GOLD_SCHEMAS)
    assert all(row.description for row in catalog_df.select("description").collect())
    assert to_multiset(catalog_df.drop("description")) == to_multiset(
        (table, field.name, ordinal, field.dataType.simpleString(), *counts)
        for table, schema in GOLD_SCHEMAS.items()
        for ordinal, field in enumerate(schema, 1)
        for counts in duckdb_conn.sql(
            f"SELECT count(*), count(*) - count({field.name}) FROM {table}"
        ).fetchall()
    )
