"""Exactly-once sinks."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smelthouse.frames import empty_table
from smelthouse.storage.locations import Location
from smelthouse.storage.scratch import freeing_pins
from smelthouse.storage.snapshots import DraftSnapshot, SnapshotStore

PARTS_PER_TIER = 8


def write_stream_to_store(
    stream_df: DataFrame,
    store: SnapshotStore,
    start: Callable[[DraftSnapshot], None],
    apply_batch: Callable[[DraftSnapshot, DataFrame], None],
) -> DataStreamWriter:
    """Apply each micro-batch exactly once to a dedicated store. ``start`` defines its tables on the first run.

    The batch ID is committed in the same manifest as the data, which makes writes idempotent: if the job fails
    between publishing and checkpointing, the batch that Spark replays is skipped. Intermediate data is deleted
    after each batch, so a long-running stream does not fill the checkpoint directory.
    """
    if not store.current().tables:
        draft = store.begin()
        start(draft)
        draft.publish(last_batch=-1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.begin()
        if batch_id > draft.properties["last_batch"]:
            with freeing_pins():
                apply_batch(draft, batch_df)
            draft.publish(last_batch=batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", (store.root / "_stream").path
    )


def append_with_tiered_compaction(
    draft: DraftSnapshot,
    table: str,
    rows: DataFrame,
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append a batch as a partition of the lowest tier, compacting each full tier into one partition of the next.

    Each row is rewritten once per tier, and the partition count grows logarithmically with the number of batches.
    """
    for tier in itertools.count():
        draft.append(table, rows, f"tier{tier}-{draft.version}")
        tier_partitions = [
            partition
            for partition in draft.tables[table].parts
            if partition.startswith(f"tier{tier}-")
        ]
        if len(tier_partitions) < PARTS_PER_TIER:
            return
        rows = compact(draft.read(table, tier_partitions))
        draft.attach(table, {}, dropping=tier_partitions)


def maintain_running_sums(
    stream_df: DataFrame,
    store: SnapshotStore,
    table: str,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Maintain ``aggregate`` over the whole stream in ``table``. All columns except ``key`` must be additive."""

    def initialize_table(draft: DraftSnapshot) -> None:
        draft.replace(table, aggregate(empty_table(store.spark, stream_df.schema)))

    def merge_batch(draft: DraftSnapshot, batch_df: DataFrame) -> None:
        combined_df = aggregate(batch_df).unionByName(draft.read(table))
        draft.replace(
            table,
            combined_df.groupBy(key).agg(
                *[
                    F.sum(name).alias(name)
                    for name in combined_df.columns
                    if name != key
                ]
            ),
        )

    return write_stream_to_store(stream_df, store, initialize_table, merge_batch)


class FileSink:
    """An append-only Parquet table backed by Spark's file sink, whose metadata log hides files of failed batches."""

    def __init__(self, folder: Location) -> None:
        self._data = folder / "data"
        self._checkpoint = folder / "_stream"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        options = {"path": self._data.path, "checkpointLocation": self._checkpoint.path}
        return stream_df.writeStream.format("parquet").options(**options)

    def read(self, schema: StructType) -> DataFrame:
        spark = self._data.spark
        if not self._data.exists():
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(self._data.path)
