"""Incremental merges of new and corrected versions into the product history.

Raw versions are stored alongside the cleaned ones because end dates are derived from raw values. Both tables
are bucketed by product number, so a product's end dates can be recomputed within a single bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.functions.text import match_key
from smelthouse.incremental.merge import replace_by_key
from smelthouse.plans.silver import clean_products, split_product_key
from smelthouse.storage.snapshots import SnapshotStore
from smelthouse.storage.splits import (
    PartitionSpec,
    choose_bucket_count,
    partition_by_hash,
)

RAW_PRODUCTS_TABLE = "raw_products"
PRODUCTS_TABLE = "products"


def store_products(store: SnapshotStore, raw_versions: DataFrame) -> None:
    """Initialise the raw and cleaned tables from raw product versions."""
    num_buckets = choose_bucket_count(raw_versions)
    raw_spec, cleaned_spec = _partition_specs(num_buckets)
    draft = store.begin()
    draft.replace(RAW_PRODUCTS_TABLE, raw_versions, raw_spec)
    draft.replace(PRODUCTS_TABLE, clean_products(raw_versions), cleaned_spec)
    draft.publish(product_buckets=num_buckets)


def merge_versions(
    store: SnapshotStore, raw_versions: DataFrame, delivery_id: str
) -> None:
    """Upsert product versions by id and recompute end dates in the affected buckets."""
    draft = store.begin()
    raw_spec, cleaned_spec = _partition_specs(draft.properties["product_buckets"])
    affected_partitions = replace_by_key(
        draft, RAW_PRODUCTS_TABLE, raw_spec, F.col("prd_id"), raw_versions, delivery_id
    )
    cleaned = clean_products(draft.read(RAW_PRODUCTS_TABLE, affected_partitions))
    draft.replace_parts(PRODUCTS_TABLE, cleaned, cleaned_spec, affected_partitions)
    draft.publish()


def _partition_specs(num_buckets: int) -> tuple[PartitionSpec, PartitionSpec]:
    _, product_number = split_product_key(F.col("prd_key"))
    return partition_by_hash(match_key(product_number), num_buckets), partition_by_hash(
        match_key("prd_key"), num_buckets
    )
