"""Incremental upserts into the cleaned customer table, and SCD Type 2 customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.operators.sieves import split_by_bloom_filter
from smelthouse.operators.versions import get_latest_per_key
from smelthouse.plans.silver import clean_customers, standardise_customers
from smelthouse.schemas import BRONZE_SCHEMAS, CUSTOMERS
from smelthouse.storage.scratch import pin
from smelthouse.storage.sizes import fits_broadcast
from smelthouse.storage.snapshots import SnapshotStore
from smelthouse.storage.splits import choose_bucket_count, partition_by_hash

CUSTOMERS_TABLE = "customers"

_COLUMNS = BRONZE_SCHEMAS[CUSTOMERS].names
_ATTRIBUTES = [name for name in _COLUMNS if name not in ("cst_id", "cst_create_date")]


def store_customers(store: SnapshotStore, raw_records: DataFrame) -> None:
    """Initialise the customer table from raw records.

    Two audit columns record each row's last change type and the number of the merge that made it, starting at 1.
    """
    num_buckets = choose_bucket_count(raw_records)
    df = clean_customers(raw_records).withColumns(
        {"change": F.lit("inserted"), "changed_by": F.lit(0)}
    )
    store.replace(
        CUSTOMERS_TABLE,
        df,
        partition_by_hash(F.col("cst_id"), num_buckets),
        customer_buckets=num_buckets,
        merges=0,
    )


def upsert_customers(store: SnapshotStore, raw_records: DataFrame) -> None:
    """Insert new customers and update those whose incoming record differs and is not older.

    Unchanged and stale records do not trigger a bucket rewrite.
    """
    draft = store.begin()
    partition_spec = partition_by_hash(
        F.col("cst_id"), draft.properties["customer_buckets"]
    )
    merge_number = draft.properties["merges"] + 1
    changes = customer_changes(
        draft.read(CUSTOMERS_TABLE), clean_customers(raw_records)
    )
    changes = pin(changes.withColumn("changed_by", F.lit(merge_number)))
    affected_partitions = partition_spec.parts_of(changes)
    unchanged = draft.read(CUSTOMERS_TABLE, affected_partitions).join(
        changes, "cst_id", "left_anti"
    )
    draft.replace_parts(
        CUSTOMERS_TABLE,
        unchanged.unionByName(changes),
        partition_spec,
        affected_partitions,
    )
    draft.publish(merges=merge_number)


def read_customers(store: SnapshotStore) -> DataFrame:
    """Return the customer table with each row's ``outcome`` in the latest merge: inserted, updated or kept."""
    snapshot = store.current()
    changed_in_latest_merge = F.col("changed_by") == snapshot.properties["merges"]
    outcome = F.when(changed_in_latest_merge, F.col("change")).otherwise("kept")
    return snapshot.read(CUSTOMERS_TABLE).select(*_COLUMNS, outcome.alias("outcome"))


def customer_versions(raw_records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: numbered versions per customer, each valid until the day before the next.

    Records are first deduplicated by customer and date, which bounds each window partition to one row per day.
    """
    daily_records = standardise_customers(
        get_latest_per_key(
            raw_records, ["cst_id", "cst_create_date"], "cst_create_date"
        )
    )
    version_window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    return daily_records.select(
        "cst_id",
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(version_window), 1).alias("valid_to"),
        F.row_number().over(version_window).alias("version_no"),
        *_ATTRIBUTES,
    )


def customer_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that are inserts or updates, with the change type in ``change``."""
    if not fits_broadcast(existing):
        incoming = pin(incoming)
        existing, _ = split_by_bloom_filter(
            existing, incoming, F.col("cst_id").cast("bigint")
        )
    before = existing.select("cst_id", F.struct(*_COLUMNS).alias("before"))
    existing_date = F.col("before.cst_create_date")
    not_stale = existing_date.isNull() | (F.col("cst_create_date") >= existing_date)
    has_changed = F.struct(*_COLUMNS) != F.col("before")
    change_type = F.when(F.isnull("before"), "inserted").when(
        not_stale & has_changed, "updated"
    )
    compared = incoming.join(before, "cst_id", "left").select(
        *_COLUMNS, change_type.alias("change")
    )
    return compared.filter(F.isnotnull("change"))
