"""Tests for audits that compare two sets of tables or only fail on a corrupted warehouse."""

from __future__ import annotations

import math

import pytest

from smelthouse.plans.gold import StoredStarSchema
from smelthouse.plans.layers import DEFAULT_RUN_TIME, Layers, read_layers
from smelthouse.quality import deliveries, queries, star
from smelthouse.schemas import CATEGORIES, FEEDS, LOCATIONS, PRODUCTS, SALES
from smelthouse.sources.deliveries import Delivery, parse_feeds
from smelthouse.sources.tables import Tables, read_raw_tables
from smelthouse.storage.locations import Location
from tests.datasets import CLEAN_FEEDS, write_delivery, write_tables
from tests.support import to_multiset, create_duckdb_connection

ENTITIES = ("customers", "products", "sales", "demographics", "locations", "categories")
BRONZE_STATEMENT_BY_FEED = {
    feed: f"bronze_{entity}" for feed, entity in zip(FEEDS, ENTITIES, strict=True)
}


def test_corrupted_star_schema_fails_integrity_check(spark, empty_dir):
    corrupted_tables = {
        "dim_customers": spark.createDataFrame(
            [(1,), (1,), (None,), (4,)], "customer_key bigint"
        ),
        "dim_products": spark.createDataFrame([(1,), (2,)], "product_key bigint"),
        "fact_sales": spark.createDataFrame(
            [(1, 1), (9, 1), (9, None)], "customer_key bigint, product_key bigint"
        ),
    }
    placeholder_tables = read_raw_tables(spark, empty_dir)
    assert to_multiset(
        star.integrity(
            Layers(
                placeholder_tables,
                placeholder_tables,
                StoredStarSchema(corrupted_tables),
                DEFAULT_RUN_TIME,
            )
        )
    ) == to_multiset(
        [
            ("dim_customers", 4, 2, 2, 2, 0, 2, False),
            ("dim_products", 2, 0, 0, 0, 1, 1, True),
        ]
    )


def test_drift_flags_only_significant_rate_changes(spark, tmp_path):
    def make_sales_tables(name: str, n_null_customers: int, n_padded: int):
        order, product, customer, *rest = CLEAN_FEEDS[SALES][0]
        rows = [
            (
                order + " " * (n < n_padded),
                product,
                None if n < n_null_customers else customer,
                *rest,
            )
            for n in range(200)
        ]
        return read_raw_tables(spark, write_tables(tmp_path / name, **{SALES: rows}))

    rates = deliveries.detect_drift(
        make_sales_tables("current", 10, 10), make_sales_tables("delivered", 50, 14)
    )
    z_score = (0.25 - 0.05) / math.sqrt(0.15 * 0.85 * 2 / 200)
    assert to_multiset(rates.filter("drifted")) == to_multiset(
        [(SALES, "null sls_cust_id", 0.05, 0.25, z_score, True)]
    )


def test_drift_reports_exact_null_rates(spark, awkward_dir):
    connection = create_duckdb_connection(
        awkward_dir, *BRONZE_STATEMENT_BY_FEED.values()
    )
    rates = (
        queries.delivery_drift(spark, awkward_dir)
        .filter("check_name LIKE 'null %'")
        .collect()
    )
    assert len(rates) == 32
    for row in rates:
        null_rate_expr = f"avg(({row.check_name.removeprefix('null ')} IS NULL)::INT)"
        table_names = (row.table_name, BRONZE_STATEMENT_BY_FEED[row.table_name])
        expected_rates = [
            connection.sql(f"SELECT {null_rate_expr} FROM {table}").fetchall()[0][0]
            for table in table_names
        ]
        assert [row.current_rate, row.delivered_rate] == pytest.approx(expected_rates)


def test_refresh_impact_counts_duplicate_rows(spark, medium_dir):
    connection = create_duckdb_connection(
        medium_dir, *BRONZE_STATEMENT_BY_FEED.values()
    )

    def compute_expected_impact(feed: str):
        before, after = (
            to_multiset(connection.table(name).fetchall())
            for name in (feed, BRONZE_STATEMENT_BY_FEED[feed])
        )
        return (
            feed,
            (before & after).total(),
            (before - after).total(),
            (after - before).total(),
        )

    assert to_multiset(queries.refresh_impact(spark, medium_dir)) == to_multiset(
        map(compute_expected_impact, FEEDS)
    )


def test_drift_flags_empty_and_rejected_feeds_but_ignores_small_changes(
    spark, tmp_path
):
    def with_locations(tables: Tables, null_interval: int) -> Tables:
        locations_df = spark.range(1_000_000).selectExpr(
            "'KD1' AS cid", f"if(id % {null_interval} = 0, NULL, 'DE') AS cntry"
        )
        return Tables(lambda feed: locations_df if feed == LOCATIONS else tables[feed])

    # Every record in the synthetic sales file is deliberately malformed.
    source = write_delivery(
        tmp_path / "delivery", **{PRODUCTS: [], SALES: [("cut short",)] * 3}
    )
    delivered, rejected = parse_feeds(
        spark, Delivery(Location(spark, source)).separated
    )
    current = read_raw_tables(spark, write_tables(tmp_path / "current", **CLEAN_FEEDS))
    rates = deliveries.detect_drift(
        with_locations(current, 100), with_locations(delivered, 80), rejected
    ).collect()
    drifted = {row[:2] for row in rates if row.drifted}
    assert drifted == {
        (PRODUCTS, "empty feed"),
        (SALES, "empty feed"),
        (SALES, "rejected lines"),
    }
    assert max(row.z_score or 0 for row in rates) > 10


def test_double_counted_sales_reconcile_with_fact_join_fan_out(spark, tmp_path):
    feeds_with_duplicates = {
        feed: CLEAN_FEEDS[feed] + CLEAN_FEEDS[feed][:1]
        for feed in (LOCATIONS, CATEGORIES)
    }
    layers = read_layers(
        spark, write_tables(tmp_path, **CLEAN_FEEDS | feeds_with_duplicates)
    )
    result_df = star.double_counted_sales(layers)
    assert to_multiset(result_df) == to_multiset(
        [("dim_products", "TENT-1", 2, 3, 460), ("dim_customers", "1", 2, 2, 200)]
    )
    assert layers.star.fact.selectExpr("count(*)", "sum(sales_amount)").first() == (
        3 + 3 + 2,
        460 + 460 + 200,
    )
