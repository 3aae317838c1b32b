"""Tests for streaming jobs, including recovery from mid-batch failures."""

from __future__ import annotations

import os
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from smelthouse.operators import joins
from smelthouse.operators.skew import deduplicate_locally
from smelthouse.plans.layers import read_layers
from smelthouse.schemas import BRONZE_SCHEMAS, CUSTOMERS, FACT_SALES, LOCATIONS, SALES
from smelthouse.session import ROCKSDB_STATE_SETTINGS
from smelthouse.sources.deliveries import Delivery
from smelthouse.storage.scratch import pin
from smelthouse.storage.snapshots import SnapshotStore
from smelthouse.streaming import customers, queries, sales, sinks
from smelthouse.streaming.arrivals import run_available_now, read_parquet_stream
from smelthouse.streaming.ingest import StreamedBronze
from tests.datasets import CLEAN_FEEDS, write_csv
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_materialized_tables,
    settings,
)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(spark, folder, store, published):
    original_commit = SnapshotStore.commit

    def crash_on_commit(self, snapshot):
        if published:
            original_commit(self, snapshot)
        raise OSError("power cut")

    def create_job():
        return sales.maintain_daily_totals(
            read_parquet_stream(folder / "landing", BRONZE_SCHEMAS[SALES]), store
        )

    failing_job = create_job()
    spark.createDataFrame(
        CLEAN_FEEDS[SALES][:1] * 2, BRONZE_SCHEMAS[SALES]
    ).write.parquet((folder / "landing/first").path)
    with mock.patch.object(SnapshotStore, "commit", crash_on_commit), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        run_available_now(failing_job)

    run_available_now(create_job())
    assert to_multiset(store.read(sales.DAILY_SALES)) == to_multiset(
        [(date(2022, 3, 1), 2, 2, 200)]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_batch_releases_intermediate_tables_and_keeps_prepared_lookups(
    spark, small_dir, folder, store
):
    stream_df = read_parquet_stream(folder / "landing", BRONZE_SCHEMAS[SALES])
    job = sales.monitor_quality(stream_df, read_layers(spark, small_dir).silver, store)
    tables_before = list_materialized_tables(spark)
    for batch_name in ("first", "second"):
        spark.createDataFrame(
            CLEAN_FEEDS[SALES][:1], BRONZE_SCHEMAS[SALES]
        ).write.parquet((folder / "landing" / batch_name).path)
        run_available_now(job)
    assert list_materialized_tables(spark) == tables_before
    assert {row.n_lines for row in store.read(sales.VIOLATION_COUNTS).collect()} == {2}


def test_local_deduplication_drops_most_duplicates_and_keeps_all_distinct_rows(spark):
    df = spark.range(60_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, id, NULL) AS id", "'same' AS text"
    )
    deduplicated = to_multiset(deduplicate_locally(df))
    assert set(deduplicated) == set(to_multiset(df))
    assert deduplicated[None, "same"] < 10


def test_each_file_is_ingested_once_regardless_of_modification_time(tmp_path, folder):
    def run_ingestion():
        run_available_now(
            *StreamedBronze(folder / "bronze").ingest(Delivery(folder / "landing"))
        )

    feed_dir = tmp_path / "landing" / LOCATIONS
    write_csv(feed_dir / "today.csv", ["KD-1,DE", "made-up damage"])
    run_ingestion()
    write_csv(feed_dir / "restored.csv", ["KD-1,DE"])
    os.utime(feed_dir / "restored.csv", (10**9, 10**9))
    run_ingestion()

    bronze = StreamedBronze(folder / "bronze")
    assert to_multiset(bronze.table(LOCATIONS)) == to_multiset(
        [("KD-1", "DE", "today.csv"), ("KD-1", "DE", "restored.csv")]
    )
    assert to_multiset(bronze.rejects(LOCATIONS)) == to_multiset(
        [("today.csv", "made-up damage", "field_count")]
    )
    assert bronze.table(SALES).isEmpty()


def test_customer_upsert_defers_compaction_until_tier_is_full(spark, folder, store):
    job = customers.upsert_latest_customers(
        read_parquet_stream(folder / "landing", BRONZE_SCHEMAS[CUSTOMERS]), store
    )
    parts = []
    for day, customer_ids in ((5, range(100)), (6, [1]), (4, [1, 2]), (7, [3])):
        records = [
            (n, f"KD{n}", f"as of {day}", None, None, None, date(2023, 1, day))
            for n in customer_ids
        ]
        spark.createDataFrame(records, BRONZE_SCHEMAS[CUSTOMERS]).write.parquet(
            (folder / f"landing/{day}").path
        )
        with mock.patch.object(sinks, "PARTS_PER_TIER", 3):
            run_available_now(job)
        parts.append(
            set(store.current().tables[customers.LATEST_CUSTOMERS].parts.values())
        )

    assert (
        list(map(len, parts)) == [1, 2, 1, 2]
        and parts[0] < parts[1]
        and parts[2] < parts[3]
    )
    names_by_id = dict(
        customers.read_latest_customers(store)
        .select("cst_id", "cst_firstname")
        .collect()
    )
    assert names_by_id == dict.fromkeys(range(100), "as of 5") | {
        1: "as of 6",
        3: "as of 7",
    }


@pytest.mark.usefixtures("as_if_huge")
def test_streaming_fact_samples_dimensions_once(spark, awkward_dir):
    with mock.patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy:
        assert_matches_sql(
            queries.stream_fact_sales(spark, awkward_dir),
            awkward_dir,
            "stream_fact_sales",
        )
    assert (
        sum(
            "customer_key" in call.args[0].columns
            for call in hot_keys_spy.call_args_list
        )
        == 1
    )


def test_fact_batch_is_read_twice_and_keeps_null_key_and_duplicate_lines(
    spark, folder, store
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    customers_df = spark.createDataFrame(
        [(7, 1), (8, 1), (9, None)], "customer_key bigint, customer_id bigint"
    )
    products_df = spark.createDataFrame(
        [(5, "TENT-1"), (6, None)], "product_key bigint, product_number string"
    )
    stream_df = read_parquet_stream(
        folder / "landing", BRONZE_SCHEMAS[SALES]
    ).mapInArrow(count_rows, BRONZE_SCHEMAS[SALES])
    keys_per_batch = [
        [("tent-1 ", 1), ("TENT-1", 2), ("TENT-1", 2), (None, 1)],
        [(None, None)],
        [],
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job = sales.append_facts(stream_df, customers_df, products_df, store)
        tables_before = list_materialized_tables(spark)
        for batch_index, keys in enumerate(keys_per_batch):
            lines = [("ON1", *pair, *CLEAN_FEEDS[SALES][0][3:]) for pair in keys]
            spark.createDataFrame(lines, BRONZE_SCHEMAS[SALES]).coalesce(
                1
            ).write.parquet((folder / f"landing/{batch_index}").path)
            run_available_now(job)
    surrogate_keys = to_multiset(
        store.read(FACT_SALES).select("product_key", "customer_key")
    )
    assert surrogate_keys == to_multiset(
        [(5, 7), (5, 8), (5, None), (5, None), (None, 7), (None, 8), (None, None)]
    )
    assert list_materialized_tables(spark) == tables_before
    assert rows_read.value == 2 * sum(map(len, keys_per_batch))


def test_optimize_lookups_detects_hot_keys_and_prunes_each_table_independently(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 1, xxhash64(id)) AS many", "id % 10 AS few"
    )
    lookup_df = pin(spark.range(50_000).selectExpr("id", "md5(string(id)) AS name"))
    lookups = [
        joins.Lookup(lookup_df, F.col(key), F.col("id"), ["name"]) for key in df.columns
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        high_cardinality, low_cardinality = joins.optimize_lookups(df, *lookups)
    assert (set(high_cardinality.hot_in_rows), low_cardinality.hot_in_rows) == ({1}, {})
    assert high_cardinality.table is lookup_df and low_cardinality.table.count() == 10


def test_stream_leaves_session_config_unchanged(spark, awkward_dir):
    session = spark.newSession()
    for conf_key in ROCKSDB_STATE_SETTINGS:
        session.conf.unset(conf_key)
    conf_before = session.conf.getAll
    assert not queries.stream_distinct_sales(session, awkward_dir).isEmpty()
    assert session.conf.getAll == conf_before
