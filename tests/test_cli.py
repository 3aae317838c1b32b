"""Tests for the CLI and the analyses it runs on a published warehouse."""

from __future__ import annotations

import re

import pytest

from smelthouse.analyses import ANALYSES
from smelthouse.cli import main
from smelthouse.incremental.merge import quarantine_table_name
from smelthouse.jobs.bronze import load_bronze_from_extracts
from smelthouse.jobs.gold import publish_gold
from smelthouse.jobs.refresh import refresh
from smelthouse.jobs.runs import RunStopped, start_run
from smelthouse.jobs.silver import load_silver
from smelthouse.jobs.warehouse import Warehouse
from smelthouse.plain_sql import statement_names
from smelthouse.plans.layers import DEFAULT_RUN_TIME
from smelthouse.schemas import LOCATIONS, SALES
from smelthouse.sources.deliveries import REJECTED_LINES
from smelthouse.sources.tables import read_raw_tables
from tests.datasets import CLEAN_FEEDS, csv_line, write_csv, write_delivery
from tests.support import assert_matches_sql, to_multiset, explain_plan


@pytest.fixture(scope="module")
def published(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with start_run(warehouse, DEFAULT_RUN_TIME) as run:
        load_bronze_from_extracts(run, read_raw_tables(spark, awkward_dir))
        load_silver(run)
        publish_gold(run)
    return warehouse


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys):
    def run_cli(command: str, *arguments: str, status: int = 0) -> str:
        assert (
            main([command, str(tmp_path / "warehouse"), *arguments, "--prefix", "cli_"])
            == status
        )
        return "".join(capsys.readouterr())

    run_cli("setup")
    assert "has been published" in run_cli("check", status=1)
    assert "no file in" in run_cli("refresh", str(tmp_path / "nothing"), status=1)

    run_cli(
        "refresh", write_delivery(tmp_path / "delivery"), "--run-time", "2025-01-06"
    )
    assert "rows_kept" in run_cli("preview", str(tmp_path / "delivery"))
    assert "460" in run_cli("sql", "SELECT sum(sales_amount) FROM cli_gold.fact_sales")
    assert "false" not in run_cli("check")
    assert "SHELTER" in run_cli("analyse", "category_sales_rollup")
    assert "year=2023" in run_cli("export")
    assert spark.table("cli_exports.sales_mart").count() == 3
    assert "Last day for payment" in run_cli("catalog")
    assert "line_text" in run_cli("rejects")
    assert "FEED_MISSING" in run_cli("log")

    for command in ("preview", "merge", "ingest"):
        assert "no feed has a file" in run_cli(
            command, str(tmp_path / "mistyped"), status=1
        )

    changes_dir = tmp_path / "changes"
    write_csv(
        changes_dir / SALES / "tuesday.csv",
        [csv_line(("ON4", *CLEAN_FEEDS[SALES][0][1:])), "ON5"],
    )
    write_csv(changes_dir / LOCATIONS / "tuesday.csv", ["kd1,Chile", ",Nowhere"])
    assert "the limit is 0" in run_cli(
        "merge", str(changes_dir), "--max-rejects", "0", status=1
    )
    assert spark.table("cli_gold.fact_sales").count() == 3
    run_cli("merge", str(changes_dir))
    joined_df = spark.table("cli_gold.fact_sales").join(
        spark.table("cli_gold.dim_customers"), "customer_key"
    )
    countries = sorted(joined_df.select("order_number", "country").collect())
    assert countries == [
        ("ON1", "Chile"),
        ("ON2", "Norway"),
        ("ON3", "Norway"),
        ("ON4", "Chile"),
    ]
    bronze = Warehouse(spark, str(tmp_path / "warehouse")).bronze
    assert bronze.read(REJECTED_LINES).collect() == [
        (SALES, "tuesday.csv", "ON5", "field_count")
    ]
    assert bronze.read(quarantine_table_name(LOCATIONS)).collect() == [
        (None, "Nowhere")
    ]
    assert run_cli("superseded").count("/gold/") == 3


def test_restart_without_run_time_resumes_all_layers(spark, tmp_path):
    source = write_delivery(tmp_path / "delivery")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "again_")
    with pytest.raises(RunStopped):
        refresh(
            source,
            warehouse,
            DEFAULT_RUN_TIME,
            stop_after=lambda layer, _: layer == "gold",
        )
    assert main(["refresh", warehouse.root.path, source, "--prefix", "again_"]) == 0
    table_entries = [
        entry for entry in warehouse.log.entries(2) if "table_name" in entry
    ]
    assert [
        entry["table_name"] for entry in table_entries if entry["status"] != "resumed"
    ] == ["dim_products", "fact_sales"]


def test_ingest_leaves_single_file_feeds_in_place_and_corrupted_star_schema_fails_check(
    spark, tmp_path
):
    for feed, rows in (CLEAN_FEEDS | {LOCATIONS: [("KD-1", "Nor\rway")]}).items():
        system, table = feed.split("_", 1)
        write_csv(
            tmp_path / "in [1]" / f"source_{system}" / f"{table.upper()}.csv",
            map(csv_line, rows),
        )
    original_paths = sorted((tmp_path / "in [1]").rglob("*"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "live_")

    def run_cli(command: str, *arguments: str) -> int:
        return main([command, warehouse.root.path, *arguments, "--prefix", "live_"])

    assert [run_cli("ingest", str(tmp_path / "in [1]")) for _ in range(2)] == [0, 0]
    assert sorted((tmp_path / "in [1]").rglob("*")) == original_paths
    countries = sorted(warehouse.star().sales("order_number", "country").collect())
    assert countries == [("ON1", "Nor\rway"), ("ON2", None), ("ON3", None)]

    warehouse.gold.replace(
        "dim_customers", warehouse.star().customers.filter("customer_key = 1")
    )
    assert run_cli("analyse", "check_star_integrity") == 1


def test_year_filter_prunes_partitions(published):
    year_df = published.star(years=[2021]).fact
    assert {path.split("/")[-2] for path in year_df.inputFiles()} == {"year=2021"}
    catalog_df = published.spark.table(
        published.gold.namespace.qualified("fact_sales_by_year")
    ).filter("year = 2021")
    assert (
        to_multiset(year_df)
        == to_multiset(catalog_df.drop("year"))
        == to_multiset(published.star().fact.filter("year(order_date) = 2021"))
    )
    assert re.search(r"PartitionFilters: .*= 2021", explain_plan(catalog_df))


def test_check_exits_nonzero_on_quality_violations(published):
    assert main(["check", published.root.path]) == 1


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_runs_on_stored_layers(published, awkward_dir, name):
    result_df = ANALYSES[name](published.layers())
    if name in statement_names():
        assert_matches_sql(result_df, awkward_dir, name)
    else:
        assert result_df.collect()
