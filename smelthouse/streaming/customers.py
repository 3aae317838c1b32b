"""Streaming upserts that maintain the cleaned customer table from out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from smelthouse.plans.silver import clean_customers, newest_customer_records
from smelthouse.storage.snapshots import DraftSnapshot, SnapshotStore
from smelthouse.streaming.sinks import (
    append_with_tiered_compaction,
    write_stream_to_store,
)

LATEST_CUSTOMERS = "latest_customers"


def upsert_latest_customers(
    raw_customers: DataFrame, store: SnapshotStore
) -> DataStreamWriter:
    """Upsert each micro-batch by appending its latest record per customer, so cost scales with batch size.

    Superseded records are filtered out on read and removed during compaction. Records are stored raw because
    ties between records with the same date are broken on raw values.
    """

    def upsert_batch(draft: DraftSnapshot, batch_df: DataFrame) -> None:
        append_with_tiered_compaction(
            draft,
            LATEST_CUSTOMERS,
            newest_customer_records(batch_df),
            newest_customer_records,
        )

    return write_stream_to_store(
        raw_customers,
        store,
        lambda draft: draft.define(LATEST_CUSTOMERS, raw_customers.schema),
        upsert_batch,
    )


def read_latest_customers(store: SnapshotStore) -> DataFrame:
    return clean_customers(store.read(LATEST_CUSTOMERS))
