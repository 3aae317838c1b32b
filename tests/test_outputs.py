"""Tests for the output tables written by quality checks and exports."""

from __future__ import annotations

from unittest import mock

import pytest

from smelthouse.plans.layers import read_layers
from smelthouse.quality import order_lines
from smelthouse.quality.scorecards import run_checks
from smelthouse.reports import mart
from smelthouse.schemas import LOAD_TIME_COLUMN, SALES
from tests.datasets import CLEAN_FEEDS, write_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_materialized_tables,
    settings,
)


def test_findings_are_persisted_and_clean_tables_pass_all_checks(
    spark, awkward_dir, store, tmp_path
):
    run_checks(read_layers(spark, awkward_dir), store)
    assert_matches_sql(
        store.read("check_order_dates"), awkward_dir, "check_order_dates"
    )

    scorecard = run_checks(
        read_layers(spark, write_tables(tmp_path / "clean", **CLEAN_FEEDS)), store
    )
    assert to_multiset(scorecard.select("n_findings", "passed")) == {(0, True): 14}
    assert store.read("check_order_dates").isEmpty()


def test_every_line_is_either_trusted_or_quarantined(
    spark, awkward_dir, store, tmp_path
):
    layers = read_layers(spark, awkward_dir)
    order_lines.quarantine_order_lines(layers, store)
    trusted = store.read(order_lines.TRUSTED_SALES)
    quarantined = store.read(order_lines.QUARANTINED_SALES)
    assert to_multiset(trusted) + to_multiset(
        quarantined.drop("faults")
    ) == to_multiset(layers.silver.sales.drop(LOAD_TIME_COLUMN))

    order_lines.quarantine_order_lines(
        read_layers(spark, write_tables(tmp_path / "clean", **CLEAN_FEEDS)), store
    )
    assert (
        store.read(order_lines.TRUSTED_SALES).count(),
        store.read(order_lines.QUARANTINED_SALES).count(),
    ) == (3, 0)


def test_quarantine_shuffles_only_potential_orphan_lines(spark, store, tmp_path):
    keys = [("TENT-1", 9), ("TARP-1", 1), ("TARP-1", 1), (None, None), ("tent-1 ", 2)]
    lines = CLEAN_FEEDS[SALES] * 100 + [
        ("ON4", *pair, *CLEAN_FEEDS[SALES][0][3:]) for pair in keys
    ]
    layers = read_layers(spark, write_tables(tmp_path, **CLEAN_FEEDS | {SALES: lines}))
    tables_before = list_materialized_tables(spark)
    enrich_patch = mock.patch.object(order_lines, "enrich", wraps=order_lines.enrich)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        order_lines.quarantine_order_lines(layers, store)
        assert list_materialized_tables(spark) == tables_before
        with enrich_patch as enrich_spy:
            order_lines.with_violations(layers)
    assert enrich_spy.call_args.args[0].count() == 3
    assert store.read(order_lines.TRUSTED_SALES).count() == 301
    fault_counts = to_multiset(
        store.read(order_lines.QUARANTINED_SALES).select("faults")
    )
    assert fault_counts == {("customer",): 1, ("product",): 2, ("customer,product",): 1}


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_quarantine_matches_sql_with_broadcast_disabled(spark, store, request, tables):
    data_dir = request.getfixturevalue(tables)
    layers = read_layers(spark, data_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        order_lines.quarantine_order_lines(layers, store)
    trusted = store.read(order_lines.TRUSTED_SALES)
    quarantined = store.read(order_lines.QUARANTINED_SALES)
    assert_matches_sql(quarantined, data_dir, "sales_quarantine")
    assert to_multiset(trusted) + to_multiset(
        quarantined.drop("faults")
    ) == to_multiset(layers.silver.sales.drop(LOAD_TIME_COLUMN))


def test_export_drops_stale_years_and_writes_self_contained_partitions(
    spark, awkward_dir, store, tmp_path
):
    assert {"2021", "undated"} < set(
        mart.export(read_layers(spark, awkward_dir), store)
    )

    partition_paths = mart.export(
        read_layers(spark, write_tables(tmp_path / "clean", **CLEAN_FEEDS)), store
    )
    assert set(partition_paths) == {"2022", "2023"}
    partition_df = spark.read.parquet(partition_paths["2023"])
    assert partition_df.columns == store.read(mart.SALES_MART).columns
    assert to_multiset(
        partition_df.select("order_year", "order_number")
    ) == to_multiset([(2023, "ON2"), (2023, "ON3")])
    assert to_multiset(
        spark.read.parquet((store.root / mart.SALES_MART).path).select("year")
    ) == {(2022,): 1, (2023,): 2}
