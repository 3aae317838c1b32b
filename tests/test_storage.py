from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smelthouse.concurrency import map_jobs
from smelthouse.storage.catalog import Namespace
from smelthouse.storage.scratch import (
    freeing_pins,
    pin,
    materialize_step,
    new_scratch_folder,
    release_materialized,
)
from smelthouse.storage.snapshots import TableNotPublishedError, SnapshotStore
from smelthouse.storage.splits import PartitionSpec
from tests.support import to_multiset, list_materialized_tables


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_changes_become_visible_atomically_on_publish(spark, store):
    before = store.replace("first", spark.range(1))
    draft = store.begin()
    draft.replace("first", spark.range(2))
    draft.replace("second", spark.range(3))

    assert ids(store.read("first")) == [0]
    with pytest.raises(TableNotPublishedError):
        store.read("second")

    draft.publish(note="both")
    reopened = SnapshotStore(store.root).current()
    assert (ids(reopened.read("first")), ids(reopened.read("second"))) == (
        [0, 1],
        [0, 1, 2],
    )
    assert reopened.properties == {"note": "both"}
    assert ids(before.read("first")) == [0]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert ids(store.read("numbers")) == [0, 1, 2]


def test_publish_fails_after_concurrent_commit(spark, store):
    stale_draft = store.begin()
    store.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_draft.publish()


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, store):
    draft = store.begin()
    draft.replace("pairs", spark.sql("SELECT 1 AS a, 2 AS b"))
    draft.append("pairs", spark.sql("SELECT 4 AS b, 3 AS a"), "more")
    assert to_multiset(draft.read("pairs")) == to_multiset([(1, 2), (3, 4)])
    with pytest.raises(ValueError, match="pairs holds"):
        draft.append("pairs", spark.sql("SELECT 5 AS a, 'six' AS b"), "wrong")


def test_partition_overwrite_drops_empty_partitions_and_preserves_others(spark, store):
    partition_spec = PartitionSpec("tens", F.floor(F.col("id") / 10))
    before = store.replace("numbers", spark.range(5, 30, 10), partition_spec)
    draft = store.begin()
    draft.replace_parts(
        "numbers", spark.range(11, 32, 20), partition_spec, ["1", "2", "3"]
    )
    after = draft.publish()

    assert ids(after.read("numbers")) == [5, 11, 31]
    assert after.folders("numbers")["0"] == before.folders("numbers")["0"]
    assert store.superseded_folders() == []


def test_superseded_folders_are_listed_but_not_removed(spark, store):
    (old_folder,) = store.replace("numbers", spark.range(1)).folders("numbers").values()
    store.replace("numbers", spark.range(2))
    assert store.superseded_folders() == [old_folder.path]
    assert old_folder.exists()


def test_catalog_views_switch_atomically_even_if_registration_fails(spark, store):
    def publish_tables(n_rows: int) -> None:
        draft = store.begin()
        draft.replace("a", spark.range(n_rows))
        draft.replace("b", spark.range(n_rows))
        Namespace("switching", store).show(draft.publish(), ["a", "b"])

    def get_row_counts() -> list[int]:
        return [spark.table(f"switching.{table}").count() for table in "ab"]

    publish_tables(1)
    original_register = Namespace._register_files

    def fail_on_table_b(namespace, table, stored_table):
        if table == "b":
            raise OSError("catalog unreachable")
        original_register(namespace, table, stored_table)

    with mock.patch.object(
        Namespace, "_register_files", fail_on_table_b
    ), pytest.raises(OSError):
        publish_tables(2)
    assert get_row_counts() == [1, 1]
    with mock.patch.object(
        Namespace, "_define_view", side_effect=OSError
    ), pytest.raises(OSError):
        publish_tables(3)
    assert get_row_counts() == [3, 3]


def test_namespace_is_owned_by_a_single_store(folder):
    Namespace("taken", SnapshotStore(folder / "it's mine")).claim()
    Namespace("taken", SnapshotStore(folder / "it's mine")).claim()
    with pytest.raises(ValueError, match="belongs to something else"):
        Namespace("taken", SnapshotStore(folder / "theirs")).drop(["anything"])


def test_materialized_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri) for file in pin(spark.range(3)).inputFiles()
    )


def test_scope_releases_tables_materialized_by_all_its_jobs_on_failure(spark):
    outer_df = pin(spark.range(3))
    tables_before = list_materialized_tables(spark)
    with pytest.raises(PySparkException, match="broken"), freeing_pins():
        release_materialized(map_jobs(spark, pin, [outer_df] * 3)[0])
        assert len(list_materialized_tables(spark) - tables_before) == 2
        pin(outer_df.select(F.raise_error("broken").cast("int").alias("id")))
    assert list_materialized_tables(spark) == tables_before and outer_df.count() == 3


def test_step_result_outlives_intermediate_tables_but_not_outer_scope(spark):
    tables_before = list_materialized_tables(spark)
    with freeing_pins():
        result_df = materialize_step(lambda: pin(spark.range(5)).filter("id > 2"))
        assert len(
            list_materialized_tables(spark) - tables_before
        ) == 1 and to_multiset(result_df) == to_multiset([(3,), (4,)])
    assert list_materialized_tables(spark) == tables_before


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(session, "anything")
