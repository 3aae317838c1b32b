"""Tests for incremental merges: partition-level rewrites, idempotency, and recovery from interruptions."""

from __future__ import annotations

from datetime import date, datetime
from unittest import mock

import pytest

from smelthouse.incremental import customers, keys, products, sales
from smelthouse.incremental.merge import quarantine_table_name
from smelthouse.plans.layers import read_layers
from smelthouse.schemas import BRONZE_SCHEMAS, CUSTOMERS, PRODUCTS, SALES
from smelthouse.storage.snapshots import SnapshotStore
from tests.datasets import CLEAN_FEEDS, write_tables
from tests.support import to_multiset


@pytest.fixture
def raw(spark):
    return lambda feed, rows: spark.createDataFrame(rows, BRONZE_SCHEMAS[feed])


def line(
    order_number: str | None, date_key: int | None, customer_id: int | None = 1
) -> tuple:
    return (
        order_number,
        "TENT-1",
        customer_id,
        date_key,
        date_key,
        date_key,
        10,
        1,
        10,
    )


def record(customer_id: int, first_name: str, create_date: date | None) -> tuple:
    return (customer_id, f"KD{customer_id}", first_name, "Marsh", "S", "M", create_date)


def test_upsert_replaces_orders_across_partitions_after_interrupted_commit(raw, store):
    existing_rows = [
        line("ON1", 20240105),
        line("ON1", None),
        line("ON2", 20240210),
        line(None, 20240211),
    ]
    updates_df = raw(
        SALES, [line("on1 ", 20240301), line("on1 ", 20240301), line(None, 20240212)]
    )
    sales.store_sales(store, raw(SALES, existing_rows))
    initial_snapshot = store.current()

    with mock.patch.object(
        SnapshotStore, "commit", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        sales.upsert_orders(store, updates_df, "march")
    assert store.read(sales.SALES_TABLE).count() == len(existing_rows)

    for _ in range(2):
        sales.upsert_orders(store, updates_df, "march")
        assert to_multiset(store.read(sales.SALES_TABLE).select("sls_ord_num")) == {
            ("on1 ",): 2,
            ("ON2",): 1,
            (None,): 1,
        }
        assert to_multiset(
            store.read(quarantine_table_name(sales.SALES_TABLE)).select("sls_order_dt")
        ) == {(date(2024, 2, 12),): 1}
    partitions = store.current().folders(sales.SALES_TABLE)
    assert set(partitions) == {"202402", "202403"}
    assert partitions["202402"] == initial_snapshot.folders(sales.SALES_TABLE)["202402"]


def test_moving_version_to_another_product_reopens_previous_version(raw, store):
    products.store_products(store, raw(PRODUCTS, CLEAN_FEEDS[PRODUCTS]))
    incoming_rows = [
        (11, "GA-GR-GRILL-1", "Grill", 9, "R", datetime(2023, 1, 1), None),
        (9, "SH-DT-TENT-1", "Dome Tent", 40, "M", datetime(2021, 1, 1), None),
        (None, "SH-DT-TENT-1", "Dome Tent", 70, "M", datetime(2024, 1, 1), None),
    ]
    for _ in range(2):
        products.merge_versions(store, raw(PRODUCTS, incoming_rows), "corrections")
        end_dates_df = store.read(products.PRODUCTS_TABLE).select(
            "prd_id", "prd_end_dt"
        )
        assert to_multiset(end_dates_df) == to_multiset(
            [(9, date(2021, 12, 31)), (10, None), (11, None)]
        )
    assert store.read(quarantine_table_name(products.RAW_PRODUCTS_TABLE)).count() == 1


def test_customer_upsert_keeps_latest_record_and_rerun_rewrites_nothing(raw, store):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    existing_rows = [
        record(1, "Old", may),
        record(2, "Old", june),
        record(3, "Old", None),
        record(4, "Old", may),
    ]
    incoming_rows = [
        record(1, "New", may),
        record(2, "New", may),
        record(3, "New", None),
        record(4, "Old ", may),
    ]
    updates_df = raw(CUSTOMERS, [*incoming_rows, record(5, "New", None)])
    customers.store_customers(store, raw(CUSTOMERS, existing_rows))

    customers.upsert_customers(store, updates_df)
    assert to_multiset(
        customers.read_customers(store).select("cst_id", "cst_firstname", "outcome")
    ) == to_multiset(
        [
            (1, "New", "updated"),
            (2, "Old", "kept"),
            (3, "New", "updated"),
            (4, "Old", "kept"),
            (5, "New", "inserted"),
        ]
    )

    merged_snapshot = store.current()
    customers.upsert_customers(store, updates_df)
    assert store.current().tables == merged_snapshot.tables
    assert to_multiset(customers.read_customers(store).select("outcome")) == {
        ("kept",): 5
    }


def test_late_arriving_customers_get_new_keys_and_only_unmatched_facts_are_rewritten(
    spark, raw, store, tmp_path
):
    sales_rows = [
        line("ON1", 20240105, 2),
        line("ON2", 20240105, 0),
        line("ON3", 20240105, 9),
        line("ON4", None, None),
    ]
    layers = read_layers(
        spark, write_tables(tmp_path / "raw", **CLEAN_FEEDS | {SALES: sales_rows})
    )
    keys.store_key_map(store, layers.star.customers)
    keys.store_fact(store, layers)
    resolved_partitions = {
        name: path
        for name, path in store.current().folders(keys.FACT_TABLE).items()
        if name != "waiting"
    }

    for is_first_run in (True, False):
        keys.extend_key_map(
            store,
            raw(CUSTOMERS, [record(0, "Late", None), record(2, "Known", None)] * 2),
        )
        keys.backfill_customer_keys(store)
        assert to_multiset(keys.read_key_map(store)) == to_multiset(
            [(1, 1, False), (2, 2, False), (0, 3, is_first_run)]
        )
        fact_df = store.read(keys.FACT_TABLE).select("order_number", "customer_key")
        assert to_multiset(fact_df) == to_multiset(
            [("ON1", 2), ("ON2", 3), ("ON3", None), ("ON4", None)]
        )
    assert (
        resolved_partitions.items() < store.current().folders(keys.FACT_TABLE).items()
    )
