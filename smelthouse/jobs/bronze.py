"""Bronze layer ingestion. Rows are cast to their schema but otherwise stored exactly as received."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by, observe_metrics
from smelthouse.jobs.runs import LoadFailed, Run, TableLoad, fingerprint
from smelthouse.schemas import FEEDS
from smelthouse.sources.csv_feeds import ACCEPTED, REJECTED
from smelthouse.sources.deliveries import (
    REJECTED_LINES,
    REJECTED_LINES_SCHEMA,
    Delivery,
)
from smelthouse.sources.tables import Tables
from smelthouse.storage.locations import Location
from smelthouse.storage.snapshots import UNPARTITIONED, DraftSnapshot

MAX_REJECTS_PER_FILE = 10


class RejectLimitExceeded(LoadFailed):
    """Raised when a file of ``feed`` exceeds the reject limit. The feed's lines were written to ``folder``."""

    def __init__(self, message: str, feed: str, folder: Location) -> None:
        super().__init__(message, "TOO_MANY_REJECTS", "22000")
        self.feed = feed
        self.folder = folder


class FeedLoad(TableLoad):
    """The load of a CSV feed, whose one pass writes accepted and rejected lines side by side."""

    def attach(self, draft: DraftSnapshot, folder: Location) -> None:
        partitions = folder.partitions("outcome")
        if ACCEPTED in partitions:
            draft.attach(self.table, {UNPARTITIONED: partitions[ACCEPTED]})
        _quarantine(draft, self.table, folder)


def load_bronze(
    run: Run,
    delivery: Delivery,
    feeds: Sequence[str] = FEEDS,
    max_rejects: int | None = MAX_REJECTS_PER_FILE,
    allow_missing: bool = False,
) -> None:
    """Overwrite the bronze tables of ``feeds`` with a delivery's CSV files.

    A feed fails if any file has more than ``max_rejects`` rejected lines, which indicates a broken export rather
    than a few bad records. A feed with no files also fails, unless ``allow_missing`` is set to load it as empty.
    The ``rejected_lines`` table holds the rejects from each feed's latest load, even if that load exceeded the limit.
    """
    inventory = delivery.inventory()

    def write_feed(feed: str, _: DraftSnapshot, folder: Location) -> Mapping[str, int]:
        n_files = inventory[feed].count if feed in inventory else 0
        if not n_files and not allow_missing:
            raise LoadFailed(
                f"no file in {(delivery.folder / feed).path}", "FEED_MISSING", "42K03"
            )
        lines, metrics = observe_metrics(
            delivery.read(feed).withColumn("feed", F.lit(feed)),
            rows_written=F.count_if(F.isnull("reason")),
            rows_rejected=F.count("reason"),
        )
        lines.write.partitionBy("outcome").parquet(folder.path)
        if max_rejects is not None and metrics.get["rows_rejected"] > max_rejects:
            _enforce_reject_limit(feed, folder, max_rejects)
        return {"n_files": n_files, **metrics.get}

    loads = [
        FeedLoad(
            feed,
            fingerprint(inventory.get(feed), max_rejects),
            partial(write_feed, feed),
        )
        for feed in feeds
    ]
    try:
        run.load_layer(run.warehouse.bronze, loads)
    except RejectLimitExceeded as error:
        quarantine_draft = run.warehouse.bronze.begin()
        _quarantine(quarantine_draft, error.feed, error.folder)
        quarantine_draft.publish()
        raise


def load_bronze_from_extracts(
    run: Run, extracts: Tables, feeds: Sequence[str] = FEEDS
) -> None:
    """Overwrite the bronze tables of ``feeds`` with already typed extracts."""
    run.load_layer(
        run.warehouse.bronze,
        [TableLoad.of(feed, partial(extracts.get, feed)) for feed in feeds],
    )


def find_file_with_most_rejects(rejected: DataFrame) -> tuple[str | None, int]:
    """The source file with the most rejected lines, and their number."""
    return count_by(rejected, "source_file").orderBy(
        F.desc("n_rows"), "source_file"
    ).first() or (None, 0)


def _quarantine(draft: DraftSnapshot, feed: str, folder: Location) -> None:
    draft.ensure(REJECTED_LINES, REJECTED_LINES_SCHEMA)
    partitions = folder.partitions("outcome")
    draft.attach(
        REJECTED_LINES,
        {feed: partitions[REJECTED]} if REJECTED in partitions else {},
        dropping=[feed],
    )


def _enforce_reject_limit(feed: str, folder: Location, limit: int) -> None:
    rejected = folder.spark.read.schema(REJECTED_LINES_SCHEMA).parquet(
        folder.partitions("outcome")[REJECTED].path
    )
    file, reject_count = find_file_with_most_rejects(rejected)
    if reject_count > limit:
        raise RejectLimitExceeded(
            f"{feed}/{file} has {reject_count} rejected lines; the limit is {limit}",
            feed,
            folder,
        )
