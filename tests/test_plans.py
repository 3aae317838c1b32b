"""Tests for the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import itertools
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from smelthouse.plans.layers import read_layers
from smelthouse.quality import checks, order_lines, reconciliation
from smelthouse.quality.scorecards import run_checks
from smelthouse.reports import customers
from smelthouse.schemas import FEEDS, GOLD_SCHEMAS, SALES, SILVER_SCHEMAS
from tests.support import explain_plan


@pytest.fixture
def layers(spark, small_dir):
    return read_layers(spark, small_dir)


def test_tables_match_declared_schemas(layers):
    tables = [
        *layers.silver.values(),
        layers.star.customers,
        layers.star.products,
        layers.star.fact,
    ]
    assert [df.schema.simpleString() for df in tables] == [
        schema.simpleString()
        for schema in (*SILVER_SCHEMAS.values(), *GOLD_SCHEMAS.values())
    ]


@pytest.mark.parametrize(
    ("feed", "shuffles"), list(zip(FEEDS, (1, 2, 0, 0, 0, 0), strict=True))
)
def test_cleaning_avoids_python_udfs_and_unnecessary_shuffles(layers, feed, shuffles):
    plan = explain_plan(layers.silver[feed])
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_fact_is_not_shuffled_when_dimensions_are_small(layers):
    assert not re.search(r"\(\d+\) Exchange", explain_plan(layers.star.fact))


@pytest.mark.usefixtures("as_if_huge")
def test_large_dimensions_are_not_broadcast(layers):
    assert not re.search("Broadcast|SinglePartition", explain_plan(layers.star.fact))


@pytest.mark.usefixtures("as_if_huge")
def test_salted_fact_is_filtered_and_pruned_before_first_shuffle(layers):
    plan = explain_plan(layers.star.fact.filter("quantity = 77").select("customer_key"))
    plan_nodes = re.split(r"\n\(\d+\) ", plan)[1:]
    before_shuffle = "".join(
        itertools.takewhile(lambda node: not node.startswith("Exchange"), plan_nodes)
    )
    assert "= 77" in before_shuffle
    assert (
        "ReadSchema: struct<sls_prd_key:string,sls_cust_id:bigint,sls_quantity:int>"
        in before_shuffle
    )


def test_checks_use_predicate_pushdown_and_column_pruning(layers):
    plan = explain_plan(checks.product_costs(layers))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_foreign_key_checks_read_only_the_parent_key(layers):
    assert "ReadSchema: struct<cst_id:bigint>" in explain_plan(
        checks.sales_customers(layers)
    )
    assert "Window" not in explain_plan(checks.sales_products(layers))


def test_order_lines_are_aggregated_before_customer_join(layers):
    plan_tree = explain_plan(customers.cohort_retention(layers)).split("\n\n")[0]
    join_to_sales_scan = plan_tree[
        plan_tree.index("Join") : plan_tree.index("Scan parquet")
    ]
    assert "HashAggregate" in join_to_sales_scan


def count_sales_scans(plan: str) -> int:
    return len(re.findall(rf"Location: .*{SALES}", plan))


def test_checks_share_one_full_scan_and_one_key_scan_of_order_lines(layers, store):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        run_checks(layers, store)
    assert len(plans) > 14 and count_sales_scans("".join(plans)) == 2
    assert not any("Join" in plan and "sls_price" in plan for plan in plans)


def test_reconciliation_scans_order_lines_once(layers):
    assert count_sales_scans(explain_plan(reconciliation.monthly_totals(layers))) == 1


def test_audit_sample_applies_partial_limit_before_shuffle(layers):
    plan = explain_plan(order_lines.audit_sample(layers))
    assert not re.search(r"hashpartitioning\([^)]*sls_", plan)
    assert re.search(r"row_number\(\), 20, Partial", plan)
