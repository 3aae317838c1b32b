"""Incremental upserts into the three cleaned ERP tables. Incoming rows replace all existing rows with the same id."""

from __future__ import annotations

from smelthouse.concurrency import map_jobs
from smelthouse.functions.text import match_key
from smelthouse.incremental.merge import replace_by_key
from smelthouse.schemas import CATEGORIES, DEMOGRAPHICS, LOCATIONS
from smelthouse.sources.tables import Tables
from smelthouse.storage.snapshots import SnapshotStore
from smelthouse.storage.splits import choose_bucket_count, partition_by_hash

ERP_IDS = {DEMOGRAPHICS: "cid", LOCATIONS: "cid", CATEGORIES: "id"}


def store_erp(store: SnapshotStore, cleaned: Tables) -> None:
    """Initialise the ERP tables, each hash-partitioned by its id."""
    draft = store.begin()
    bucket_counts = {feed: choose_bucket_count(cleaned[feed]) for feed in ERP_IDS}

    def write_feed(feed: str) -> None:
        draft.replace(
            feed,
            cleaned[feed],
            partition_by_hash(match_key(ERP_IDS[feed]), bucket_counts[feed]),
        )

    map_jobs(store.spark, write_feed, ERP_IDS)
    draft.publish(erp_buckets=bucket_counts)


def upsert_erp(store: SnapshotStore, cleaned: Tables, delivery_id: str) -> None:
    """Upsert a cleaned delivery into all three tables atomically. Rows without an id are quarantined."""
    draft = store.begin()

    def upsert_feed(feed: str) -> None:
        key = match_key(ERP_IDS[feed])
        partition_spec = partition_by_hash(key, draft.properties["erp_buckets"][feed])
        replace_by_key(draft, feed, partition_spec, key, cleaned[feed], delivery_id)

    map_jobs(store.spark, upsert_feed, ERP_IDS)
    draft.publish()
