"""Incrementally load the warehouse from newly landed CSV files with Structured Streaming."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smelthouse.jobs.gold import publish_gold
from smelthouse.jobs.runs import start_run
from smelthouse.jobs.silver import load_silver
from smelthouse.jobs.warehouse import Warehouse
from smelthouse.schemas import BRONZE_SCHEMAS, FEEDS
from smelthouse.sources.csv_feeds import ACCEPTED, REJECTED
from smelthouse.sources.deliveries import (
    REJECTED_LINES,
    REJECTED_LINES_SCHEMA,
    Delivery,
)
from smelthouse.storage.scratch import freeing_pins
from smelthouse.streaming.arrivals import FILES_PER_BATCH, run_available_now


def ingest_new_files(
    landing: Delivery, warehouse: Warehouse, run_time: datetime
) -> None:
    """Append files that arrived since the last call to bronze exactly once, then publish silver and gold.

    A late-arriving customer or product can change the keys of any historical order line, so silver and gold are
    derived from all bronze rows. That step is skipped if they are already up to date. Call this again to resume
    after a stop or a crash.
    """
    bronze, commit_lock = warehouse.bronze, Lock()

    def append_batch(feed: str, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"last_batch_of_{feed}"
        if batch_id <= bronze.current().properties.get(last_batch_key, -1):
            return
        batch_dir = bronze.new_folder(feed)
        batch_df.withColumn("feed", F.lit(feed)).write.partitionBy("outcome").parquet(
            batch_dir.path
        )
        with commit_lock:
            txn = bronze.begin()
            txn.ensure(REJECTED_LINES, REJECTED_LINES_SCHEMA)
            for outcome, partition in batch_dir.partitions("outcome").items():
                txn.attach(
                    {ACCEPTED: feed, REJECTED: REJECTED_LINES}[outcome],
                    {f"{feed}:{batch_id}": partition},
                )
            txn.publish(**{last_batch_key: batch_id})

    def build_stream_writer(feed: str) -> DataStreamWriter:
        writer = landing.watch(feed, FILES_PER_BATCH).writeStream.foreachBatch(
            partial(append_batch, feed)
        )
        return writer.option(
            "checkpointLocation", (bronze.root / "_stream" / feed).path
        )

    if not BRONZE_SCHEMAS.keys() <= bronze.current().tables.keys():
        warehouse.setup()
    with start_run(warehouse, run_time) as run, freeing_pins():
        with run.logged(layer=bronze.name):
            run_available_now(*map(build_stream_writer, FEEDS))
        bronze_version = bronze.current().version
        if warehouse.gold.current().properties.get("ingested_up_to") != bronze_version:
            load_silver(run)
            publish_gold(run)
            warehouse.gold.begin().publish(ingested_up_to=bronze_version)
