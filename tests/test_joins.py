from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from smelthouse.operators import skew
from smelthouse.operators.joins import (
    Lookup,
    enrich,
    inner_join_lookup,
    find_orphans,
    not_in,
)
from smelthouse.operators.skew import MIN_SALTS, hot_keys
from smelthouse.plans.gold import integrate_customers
from smelthouse.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SILVER_SCHEMAS
from smelthouse.sources.tables import Tables
from tests.support import to_multiset, largest_partition_share, explain_plan, settings

JOIN_KEY = "key"


def make_keyed_df(spark, keys, value_col: str):
    return spark.createDataFrame(
        [(key, i % 5) for i, key in enumerate(keys)], f"key string, {value_col} int"
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_joins_match_unsalted_joins_with_skew_on_either_side(spark):
    df = make_keyed_df(
        spark, ["left", "both", None, "lonely"] * 12 + ["right", "cold", "orphan"], "a"
    )
    lookup_df = make_keyed_df(
        spark, ["right", "both", None, "unused"] * 4 + ["left", "left", "cold"], "b"
    )
    lookup = Lookup.by(JOIN_KEY, lookup_df, unique=False)

    assert to_multiset(enrich(df, lookup)) == to_multiset(
        df.join(lookup_df, JOIN_KEY, "left")
    )
    assert to_multiset(inner_join_lookup(df, lookup)) == to_multiset(
        df.join(lookup_df, JOIN_KEY)
    )
    assert to_multiset(
        find_orphans(df, lookup_df, F.col(JOIN_KEY), F.col(JOIN_KEY))
    ) == to_multiset(df.dropna().join(lookup_df, JOIN_KEY, "left_anti"))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, hot_key):
    df = spark.range(4_000, numPartitions=16).select(
        F.expr(f"if(id % 10 > 0, {hot_key}, id)").alias(JOIN_KEY)
    )
    lookup_df = spark.range(4_000).select(
        F.col("id").alias(JOIN_KEY), F.col("id").alias("value")
    )

    assert largest_partition_share(df.join(lookup_df, JOIN_KEY, "left")) > 0.9
    assert largest_partition_share(enrich(df, Lookup.by(JOIN_KEY, lookup_df))) < 0.35


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_in_lookup_table_is_distributed_across_partitions(spark):
    lookup_df = spark.range(4_000, numPartitions=16).select(
        F.expr("if(id % 10 > 0, 7, id)").alias(JOIN_KEY), "id"
    )
    joined_df = enrich(
        spark.range(100).toDF(JOIN_KEY), Lookup.by(JOIN_KEY, lookup_df, unique=False)
    )
    assert largest_partition_share(joined_df) < 0.35


def test_small_lookup_table_is_broadcast_without_shuffle(spark):
    lookup_df = spark.range(10).select(
        F.col("id").alias(JOIN_KEY), F.lit("x").alias("value")
    )
    plan = explain_plan(
        enrich(spark.range(10**9).toDF(JOIN_KEY), Lookup.by(JOIN_KEY, lookup_df))
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_huge")
def test_join_fan_out_does_not_skew_next_join(spark):
    def make_silver_df(feed: str, key_col: str, key_expr: str):
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in SILVER_SCHEMAS[feed]
        }
        return (
            spark.range(6_000, numPartitions=16)
            .withColumns(null_columns | {key_col: F.expr(f"string({key_expr})")})
            .drop("id")
        )

    silver = {
        CUSTOMERS: make_silver_df(CUSTOMERS, "cst_key", "id").filter(
            "cst_key % 10 = 7"
        ),
        DEMOGRAPHICS: make_silver_df(DEMOGRAPHICS, "cid", "if(id % 3 = 0, 7, id)"),
        LOCATIONS: make_silver_df(LOCATIONS, "cid", "if(id = 0, 7, id)"),
    }
    joined_df = integrate_customers(Tables(silver.get))
    expected_df = silver[CUSTOMERS].withColumn("cid", F.col("cst_key"))
    expected_df = expected_df.join(silver[DEMOGRAPHICS], "cid", "left").join(
        silver[LOCATIONS], "cid", "left"
    )
    assert to_multiset(joined_df.select("cst_key")) == to_multiset(
        expected_df.select("cst_key")
    )
    assert largest_partition_share(joined_df) < 0.35


@pytest.mark.usefixtures("as_if_huge")
def test_join_fan_out_does_not_skew_next_join_on_different_key(spark):
    lookup_df = spark.range(4_000, numPartitions=MIN_SALTS).select(
        F.expr("if(id % 10 > 0, 7, id)").alias(JOIN_KEY), "id"
    )
    df = spark.range(100).selectExpr("id AS key", "-id AS other")
    other_df = spark.range(-50, 0).toDF("other")
    # Use the default salt count: with only 16 salts, 7 happen to hash to the same one of the 8 partitions.
    with mock.patch.object(skew, "MIN_SALTS", MIN_SALTS):
        joined_df = enrich(
            df,
            Lookup.by(JOIN_KEY, lookup_df, unique=False),
            Lookup.by("other", other_df.withColumn("n", F.lit(1))),
        )
    assert largest_partition_share(joined_df) < 0.35
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, JOIN_KEY, "left").selectExpr(
            "*", "if(key BETWEEN 1 AND 50, 1, NULL)"
        )
    )


def test_hot_keys_are_detected_by_sampling_and_salted_by_frequency(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 WHEN id % 50 = 2 THEN -3 WHEN id % 9 > 1 THEN id END"
    salt_counts = hot_keys(
        spark.range(3_000_000).select(F.expr(key_expr).alias(JOIN_KEY)), F.col(JOIN_KEY)
    )
    assert salt_counts == {-1: 64, -2: pytest.approx(19, abs=2)}


@pytest.mark.parametrize(
    ("parent_keys", "expected"),
    [(["a"], ["b"]), (["a", None], []), ([], ["a", "b", None])],
    ids=str,
)
def test_not_in_follows_three_valued_logic(spark, parent_keys, expected):
    result_df = not_in(
        make_keyed_df(spark, ["a", "b", None], "a"),
        make_keyed_df(spark, parent_keys, "b"),
        F.col(JOIN_KEY),
        F.col(JOIN_KEY),
    )
    assert to_multiset(result_df.select(JOIN_KEY)) == to_multiset(
        (key,) for key in expected
    )


def test_large_lookup_table_is_not_shuffled_for_small_input(spark):
    lookup_df = spark.range(300_000).select(
        F.col("id").alias(JOIN_KEY), F.xxhash64("id").alias("value")
    )
    df = spark.createDataFrame([(7,), (7,), (-1,), (None,)], "key bigint")
    lookup = Lookup.by(JOIN_KEY, lookup_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        filtered_lookup = lookup.prepared().narrowed(df)
        assert (
            filtered_lookup.table.count() == 1
            and "hashpartitioning" not in explain_plan(filtered_lookup.table)
        )
        assert to_multiset(enrich(df, filtered_lookup)) == to_multiset(
            df.join(lookup_df, JOIN_KEY, "left")
        )
