"""Validate profiles, samples and estimates against exact values, as they have no single SQL equivalent."""

from __future__ import annotations

from collections import Counter

import pytest

from smelthouse.estimates import queries as estimates
from smelthouse.quality import queries as quality
from smelthouse.schemas import BRONZE_SCHEMAS, SALES, TEXT
from tests.support import to_multiset, create_duckdb_connection

BRONZE_FIELDS = [
    (table, field) for table, schema in BRONZE_SCHEMAS.items() for field in schema
]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    conn = create_duckdb_connection(data_dir)

    def compute_expected_profile(table, field):
        max_length_expr = "max(length(v))" if field.dataType == TEXT else "NULL"
        agg_exprs = f"count(*), count(*) - count(v), count(DISTINCT v), min(v)::TEXT, max(v)::TEXT, {max_length_expr}"
        (row,) = conn.sql(
            f"SELECT {agg_exprs} FROM (SELECT {field.name} AS v FROM {table})"
        ).fetchall()
        return (table, field.name, *row)

    assert to_multiset(quality.column_profile(spark, data_dir)) == to_multiset(
        compute_expected_profile(*column) for column in BRONZE_FIELDS
    )


def test_audit_sample_has_up_to_twenty_source_rows_per_stratum(spark, data_dir):
    lines = create_duckdb_connection(data_dir, "repaired_sales").sql(
        f"""SELECT date_trunc('month', order_date)::DATE AS order_month,
            amount IS DISTINCT FROM sls_sales OR price IS DISTINCT FROM sls_price AS repaired,
            count(*) OVER (PARTITION BY order_month, repaired), {", ".join(BRONZE_SCHEMAS[SALES].names)}
        FROM repaired_sales"""
    )
    population = to_multiset(lines.fetchall())
    sample = to_multiset(quality.sales_audit_sample(spark, data_dir))
    assert sample <= population
    assert Counter(row[:3] for row in sample.elements()) == {
        row[:3]: min(row[2], 20) for row in population
    }


def test_column_cardinalities(spark, data_dir):
    conn = create_duckdb_connection(data_dir)
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_column_cardinality(spark, data_dir).collect()
    }
    assert all(n_distinct <= n_values for n_values, n_distinct in actual.values())
    assert len(actual) == len(BRONZE_FIELDS)
    for table, field in BRONZE_FIELDS:
        exact = conn.sql(
            f"SELECT count({field.name}), count(DISTINCT {field.name}) FROM {table}"
        )
        ((n_values, n_distinct),) = exact.fetchall()
        assert actual[table, field.name] == (n_values, approx_estimate(n_distinct))


def test_distinct_buyers(spark, data_dir):
    exact = create_duckdb_connection(data_dir, "silver_sales").sql(
        """SELECT grain, date_trunc(grain, sls_order_dt)::DATE, count(*), count(DISTINCT sls_cust_id)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM silver_sales)
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY ALL"""
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert actual == {
        (grain, start): (n_lines, approx_estimate(n_buyers))
        for grain, start, n_lines, n_buyers in exact.fetchall()
    }


def test_order_value_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = create_duckdb_connection(data_dir, "silver_sales").sql(
        """SELECT order_year, list(value) FROM (
            SELECT year(min(sls_order_dt)) AS order_year, coalesce(sum(sls_sales), 0) AS value
            FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY upper(rtrim(sls_ord_num, ' '))
        ) WHERE order_year IS NOT NULL GROUP BY ALL"""
    )
    values_by_year = dict(exact.fetchall())
    actual = estimates.approx_order_value_quantiles(spark, data_dir).collect()

    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (year, percentile)
        for year in values_by_year
        for percentile in (25, 50, 75, 90, 99)
    )
    for year, percentile, n_orders, value in actual:
        assert n_orders == len(values_by_year[year])
        assert value in values_by_year[year]
        assert (
            sum(other < value for other in values_by_year[year])
            <= (percentile + 0.5) / 100 * n_orders
        )
        assert (
            sum(other <= value for other in values_by_year[year])
            >= (percentile - 0.5) / 100 * n_orders
        )


def test_hot_keys(spark, data_dir):
    actual = estimates.approx_hot_keys(spark, data_dir).collect()
    for column in ("sls_cust_id", "sls_prd_key"):
        key_counts_sql = f"SELECT upper(rtrim({column}::TEXT, ' ')), count(*) FROM {SALES} WHERE {column} NOT NULL GROUP BY 1"
        exact = Counter(
            dict(create_duckdb_connection(data_dir).sql(key_counts_sql).fetchall())
        )
        n_rows = exact.total()
        reported = {
            row.key_value: row[2:] for row in actual if row.column_name == column
        }

        assert {key for key in exact if exact[key] >= 0.01 * n_rows} <= set(reported)
        assert all(exact[key] >= 0.005 * n_rows for key in reported)
        assert reported == {
            key: (pytest.approx(exact[key], abs=0.005 * n_rows), n_rows)
            for key in reported
        }
