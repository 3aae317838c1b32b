"""Tests that compare operators against the global and per-key window functions they replace."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smelthouse.operators.joins import Lookup
from smelthouse.operators.numbering import add_row_numbers, add_running_totals
from smelthouse.operators.percentiles import cumulative_histogram, percentile
from smelthouse.operators.sampling import (
    sample_from_files,
    stratified_sample,
    top_n_per_group,
)
from smelthouse.operators.versions import (
    derive_end_dates,
    enrich_as_of,
    get_latest_per_key,
    flag_first_per_key,
)
from tests.support import to_multiset, largest_partition_share, explain_plan

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def versions(spark):
    """Return a multi-partition DataFrame with a hot key, null keys, null start times, ties and duplicate rows."""
    rng = random.Random(3)
    start_times = [
        None,
        *(datetime(2024, 1, day, hour) for day in (1, 2, 9) for hour in (0, 8)),
    ]
    keys = ["hot"] * 12 + [None, *"abcdefghij"]
    rows = [
        (rng.choice(keys), rng.choice(start_times), rng.choice([None, -4, 1, 2]))
        for _ in range(300)
    ]
    return spark.createDataFrame(
        [*rows, ("undated", None, 1)], "key string, start timestamp_ntz, value int"
    )


def test_get_latest_per_key_matches_window(versions):
    df = versions.withColumn("start", F.col("start").cast("date"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("start"), "value")
    )
    expected_df = (
        df.dropna(subset="key")
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
    )
    assert to_multiset(get_latest_per_key(df, ["key"], "start")) == to_multiset(
        expected_df
    )


def test_flag_first_per_key_flags_one_row_among_duplicates(versions):
    is_first = (
        F.row_number().over(Window.partitionBy("key").orderBy("start", "value")) == 1
    )
    assert to_multiset(
        flag_first_per_key(versions, ["key"], ["start", "value"], "first")
    ) == to_multiset(versions.withColumn("first", is_first))


def test_derive_end_dates_matches_window(versions):
    next_start = F.lead(F.col("start").cast("date")).over(
        Window.partitionBy("key").orderBy("start", "value")
    )
    result_df = derive_end_dates(versions, F.col("key"), "start", ["value"], "end")
    assert to_multiset(result_df) == to_multiset(
        versions.withColumn("end", F.date_sub(next_start, 1))
    )


def test_window_operators_avoid_skew_on_large_group_of_duplicates(spark):
    duplicates_df = spark.range(4_000, numPartitions=16).selectExpr(
        "id div 9999 AS key", "DATE '2024-01-01' AS start"
    )
    assert (
        largest_partition_share(
            derive_end_dates(duplicates_df, F.col("key"), "start", [], "end")
        )
        < 0.35
    )
    assert (
        largest_partition_share(
            flag_first_per_key(duplicates_df, ["key"], ["start"], "first")
        )
        < 0.35
    )
    assert largest_partition_share(add_row_numbers(duplicates_df, "n", ["key"])) < 0.35


def test_add_row_numbers_matches_window(versions):
    order_by = [F.upper("key").desc(), "start", "value"]
    result_df = add_row_numbers(versions, "n", order_by)
    assert result_df.dtypes[0] == ("n", "bigint")
    assert to_multiset(result_df) == to_multiset(
        versions.select(F.row_number().over(Window.orderBy(*order_by)), "*")
    )


def test_add_running_totals_matches_window(versions):
    order_by = ["key", "start", "value"]
    cumulative_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected_df = versions.select(
        "*",
        F.row_number().over(cumulative_window),
        F.coalesce(F.sum("value").over(cumulative_window), F.lit(0)),
        F.sum("value").over(Window.partitionBy()),
    )
    assert to_multiset(add_running_totals(versions, order_by, "value")) == to_multiset(
        expected_df
    )


def test_as_of_join_finds_effective_version_for_any_history_length(spark):
    def offset_to_date(offset: int) -> date:
        return date(2024, 1, 1) + timedelta(days=offset)

    history = [
        (size, offset_to_date(2 * n), cost)
        for size in range(1, 19)
        for n in range(size)
        for cost in (None, n)
    ]
    history += [(None, offset_to_date(0), 99), (3, None, 99)]
    rows = [
        (key, as_of_date)
        for key in (None, *range(20))
        for as_of_date in (None, *map(offset_to_date, range(-1, 38)))
    ] * 2

    def get_expected_cost(key, as_of_date):
        valid_versions = [
            (start, cost)
            for k, start, cost in history
            if None not in (k, start, as_of_date, cost) and k == key
        ]
        return max(
            (version for version in valid_versions if version[0] <= as_of_date),
            default=(None, None),
        )[1]

    history_df = spark.createDataFrame(history, "key int, start date, cost int")
    df = spark.createDataFrame(rows, "key int, day date")
    result_df = enrich_as_of(
        df, Lookup(history_df, F.col("key"), F.col("key"), ["cost"]), "day", "start"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, get_expected_cost(*row)) for row in rows
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randrange(9) for _ in range(size)) for size in range(1, 42)
    }
    df = spark.createDataFrame(
        [(size, v) for size, values in groups.items() for v in values],
        "size int, v int",
    )
    result_df = (
        cumulative_histogram(df, ["size"], "v")
        .groupBy("size")
        .agg(percentile("v", 50), percentile("v", 95))
    )
    assert to_multiset(result_df) == to_multiset(
        (n, values[(n - 1) // 2], values[(95 * n - 1) // 100])
        for n, values in groups.items()
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(versions):
    assert "row_number(), 2, Partial" in explain_plan(
        top_n_per_group(versions, ["key"], ["value"], 2)
    )


def test_stratified_sample_has_exact_sizes_and_depends_only_on_rows_and_seed(versions):
    population = to_multiset(versions)
    sample = to_multiset(stratified_sample(versions, ["key"], 10, seed=1))
    stratum_sizes = Counter(key for key, *_ in population.elements())

    assert sample <= population
    assert Counter(key for key, *_ in sample.elements()) == {
        key: min(n, 10) for key, n in stratum_sizes.items()
    }
    assert sample == to_multiset(
        stratified_sample(versions.repartition(3, "value"), ["key"], 10, seed=1)
    )
    assert sample != to_multiset(stratified_sample(versions, ["key"], 10, seed=2))


@pytest.mark.parametrize("sample", [stratified_sample, sample_from_files])
def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(
    spark, tmp_path, sample
):
    # Each of the 3,000 strata has six copies of row 0 and one each of rows 6 to 9. Sample three rows per stratum.
    df = spark.range(30_000).selectExpr(
        "id div 10 AS stratum", "if(id % 10 < 6, 0, id % 10) AS row"
    )
    df.toPandas().to_parquet(tmp_path / "rows.parquet")
    sampled_rows = to_multiset(
        sample(spark.read.parquet(str(tmp_path)), ["stratum"], 3, seed=0)
    )
    counts_by_row = Counter(row for _, row in sampled_rows.elements())

    assert counts_by_row == pytest.approx(
        {0: 5_400, 6: 900, 7: 900, 8: 900, 9: 900}, abs=130
    )
    assert sum(n == 3 for n in sampled_rows.values()) == pytest.approx(
        3_000 / 6, abs=70
    )
