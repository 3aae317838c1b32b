"""Stable customer surrogate keys, and fact backfills for late-arriving customers.

A full refresh assigns keys in id order, so one new low id shifts every key after it. Facts that persist across
loads need a key map instead, in which new customers get keys above the current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import observe_metrics
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.operators.numbering import add_row_numbers
from smelthouse.plans.gold import FACT_COLUMNS, build_fact
from smelthouse.plans.layers import Layers
from smelthouse.storage.snapshots import DraftSnapshot, SnapshotStore
from smelthouse.storage.splits import PartitionSpec

KEY_MAP = "customer_keys"
FACT_TABLE = "fact"

# The fact partition for rows with no customer key yet. All other partitions are immutable.
_PENDING_PARTITION = "waiting"


def store_key_map(store: SnapshotStore, dim_customers: DataFrame) -> None:
    """Initialise the key map from a customer dimension. A customer with several rows keeps the smallest key."""
    (last_key,) = dim_customers.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()
    key_map = dim_customers.groupBy("customer_id").agg(
        F.min("customer_key").alias("customer_key")
    )
    store.replace(KEY_MAP, key_map, last_key=last_key, last_old_key=last_key)


def extend_key_map(store: SnapshotStore, raw_records: DataFrame) -> None:
    """Assign the next surrogate keys to unmapped customer ids, in id order. The write is append-only."""
    draft = store.begin()
    last_key = draft.properties["last_key"]
    incoming_ids = (
        raw_records.select(F.col("cst_id").alias("customer_id")).dropna().distinct()
    )
    unmapped_ids = incoming_ids.join(draft.read(KEY_MAP), "customer_id", "left").filter(
        F.isnull("customer_key")
    )
    numbered_ids = add_row_numbers(
        unmapped_ids.select("customer_id"), "n", ["customer_id"]
    )
    new_keys = numbered_ids.select(
        "customer_id", (F.col("n") + last_key).alias("customer_key")
    )
    new_keys, metrics = observe_metrics(new_keys, last_key=F.max("customer_key"))
    draft.append(KEY_MAP, new_keys, f"after-{last_key}")
    draft.publish(last_key=metrics.get["last_key"] or last_key, last_old_key=last_key)


def read_key_map(store: SnapshotStore) -> DataFrame:
    """Return the key map, with ``is_new`` flagging customers added by the latest delivery."""
    snapshot = store.current()
    return snapshot.read(KEY_MAP).withColumn(
        "is_new", F.col("customer_key") > snapshot.properties["last_old_key"]
    )


def store_fact(store: SnapshotStore, layers: Layers) -> None:
    """Write the fact table with ``customer_id`` and a separate partition for null customer keys, to allow backfills."""
    star = layers.star
    fact = build_fact(
        layers.silver.sales,
        star.customers,
        star.products,
        (*FACT_COLUMNS, "sls_cust_id"),
    )
    fact = fact.withColumnRenamed("sls_cust_id", "customer_id")
    draft = store.begin()
    draft.define(FACT_TABLE, fact.schema)
    _write_fact_partitions(draft, fact)
    draft.publish()


def backfill_customer_keys(store: SnapshotStore) -> DataFrame:
    """Backfill missing customer keys from the key map and return the rewritten rows, matched or not.

    Only rows in the pending partition are read and rewritten; the rest of the fact table is untouched.
    """
    draft = store.begin()
    pending = draft.read(FACT_TABLE, [_PENDING_PARTITION]).drop("customer_key")
    written_partitions = _write_fact_partitions(
        draft, enrich(pending, Lookup.by("customer_id", draft.read(KEY_MAP)))
    )
    return draft.publish().read(FACT_TABLE, written_partitions)


def _write_fact_partitions(draft: DraftSnapshot, df: DataFrame) -> set[str]:
    """Write keyed rows to a new partition, overwrite the pending one with the rest, and return the partitions written."""
    partition_expr = F.when(F.isnull("customer_key"), _PENDING_PARTITION).otherwise(
        f"keyed-{draft.version}"
    )
    return draft.replace_parts(
        FACT_TABLE,
        df,
        PartitionSpec("part", partition_expr, coarse=True),
        [_PENDING_PARTITION],
    )
