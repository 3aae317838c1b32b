"""Streaming ingestion of CSV files into the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smelthouse.frames import union_with_label
from smelthouse.schemas import BRONZE_SCHEMAS, FEEDS, TEXT, table_schema
from smelthouse.sources.csv_feeds import ACCEPTED, REJECTED
from smelthouse.sources.deliveries import Delivery
from smelthouse.storage.locations import Location
from smelthouse.streaming.arrivals import FILES_PER_BATCH
from smelthouse.streaming.sinks import FileSink

_INGEST_METADATA_SCHEMA = table_schema(
    source_file=TEXT, line_text=TEXT, reason=TEXT, outcome=TEXT
)


class StreamedBronze:
    """The six bronze tables and their quarantined rows.

    A feed's accepted and rejected rows share one sink, so they are committed atomically.
    """

    def __init__(self, folder: Location) -> None:
        self._sinks = {feed: FileSink(folder / feed) for feed in FEEDS}

    def ingest(
        self, delivery: Delivery, files_per_batch: int = FILES_PER_BATCH
    ) -> list[DataStreamWriter]:
        """Return one stream writer per feed. Files must arrive by atomic rename and are loaded exactly once."""
        return [
            sink.writer(delivery.watch(feed, files_per_batch)).partitionBy("outcome")
            for feed, sink in self._sinks.items()
        ]

    def table(self, feed: str) -> DataFrame:
        """Return the accepted rows of a feed, each with its ``source_file``."""
        return (
            self._lines(feed)
            .filter(F.col("outcome") == ACCEPTED)
            .select(*BRONZE_SCHEMAS[feed].names, "source_file")
        )

    def rejects(self, feed: str) -> DataFrame:
        return (
            self._lines(feed)
            .filter(F.col("outcome") == REJECTED)
            .select("source_file", "line_text", "reason")
        )

    def lines_per_file(self) -> DataFrame:
        """Count the loaded and rejected rows for each source file."""
        outcomes_df = union_with_label(
            "feed",
            {
                feed: self._lines(feed).select("source_file", "outcome")
                for feed in FEEDS
            },
        )
        return outcomes_df.groupBy("feed", "source_file").agg(
            F.count_if(F.col("outcome") == ACCEPTED).alias("rows_loaded"),
            F.count_if(F.col("outcome") == REJECTED).alias("rows_rejected"),
        )

    def _lines(self, feed: str) -> DataFrame:
        return self._sinks[feed].read(
            StructType([*BRONZE_SCHEMAS[feed], *_INGEST_METADATA_SCHEMA])
        )
