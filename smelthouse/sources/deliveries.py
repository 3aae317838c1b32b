"""Read a delivery: a directory with one subdirectory of CSV files per feed.

    <delivery>/crm_sales_details/shop.csv
    <delivery>/crm_sales_details/online.csv/part-0 ...

Each entry in a feed's directory is one source file. An entry may itself be a directory of part files, each
with its own header, which is how a distributed export writes one large file.

A single-file feed may instead be placed in its source system's directory, with a case-insensitive file name:

    <delivery>/source_<system>/<table>.csv      for the feed <system>_<table>

A feed includes the files from both locations. The line separator is LF. Reading never modifies the directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from smelthouse.concurrency import map_jobs
from smelthouse.frames import empty_table, union_all
from smelthouse.schemas import BRONZE_SCHEMAS, FEEDS, TEXT, table_schema
from smelthouse.sources.csv_feeds import (
    LINES_SCHEMA,
    ParseResult,
    extract_data_lines,
    parse_lines,
    split_by_outcome,
)
from smelthouse.sources.tables import Tables
from smelthouse.storage.locations import Location

# Quarantine table for lines rejected during a load or merge.
REJECTED_LINES = "rejected_lines"
REJECTED_LINES_SCHEMA = table_schema(
    feed=TEXT, source_file=TEXT, line_text=TEXT, reason=TEXT
)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader for incoming files. By default, Spark would skip files a week older than the newest."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def parse_feeds(
    spark: SparkSession, parse_feed: Callable[[str], ParseResult]
) -> tuple[Tables, Tables]:
    """Parse all six feeds side by side: their typed rows, and their rejected lines."""
    results = dict(zip(FEEDS, map_jobs(spark, parse_feed, FEEDS), strict=True))
    return Tables(lambda feed: results[feed].accepted), Tables(
        lambda feed: results[feed].rejected
    )


@dataclass(frozen=True)
class FeedFingerprint:
    """A feed's source file count and a hash of the file metadata for change detection."""

    count: int
    fingerprint: int


class Delivery:
    """The CSV files under one directory, readable as a batch or a stream.

    With ``in_waves``, each subdirectory has the layout of a delivery, so many files can arrive in a single rename.
    """

    def __init__(self, folder: Location, in_waves: bool = False) -> None:
        self.folder = folder.absolute()
        self.spark = folder.spark
        escaped_root = Location(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder.path)
        )
        self._roots = escaped_root / "*" if in_waves else escaped_root

    def read(self, feed: str) -> DataFrame:
        """Return the feed's lines parsed by :func:`parse_lines`, each with its ``source_file``. May be empty."""
        if not self._is_present(feed):
            return parse_lines(
                empty_table(self.spark, LINES_SCHEMA), BRONZE_SCHEMAS[feed]
            )
        text_df = self.spark.read.text(
            self._glob(feed), lineSep="\n", recursiveFileLookup=True
        )
        return parse_lines(
            extract_data_lines(text_df, self._source_file()), BRONZE_SCHEMAS[feed]
        )

    def separated(self, feed: str) -> ParseResult:
        """The feed's typed rows and its rejected lines."""
        return split_by_outcome(self.read(feed), BRONZE_SCHEMAS[feed])

    def tables(self) -> Tables:
        """Return each feed's accepted lines as a typed table, without loading it into the warehouse."""
        return Tables(lambda feed: self.separated(feed).accepted)

    def watch(self, feed: str, files_per_batch: int) -> DataFrame:
        """Stream the feed's files as they arrive, parsed as in :meth:`read`."""
        text_df = build_file_stream_reader(self.spark, files_per_batch).text(
            self._glob(feed), lineSep="\n"
        )
        return parse_lines(
            extract_data_lines(text_df, self._source_file()), BRONZE_SCHEMAS[feed]
        )

    def inventory(self) -> dict[str, FeedFingerprint]:
        """Fingerprint each feed that has a non-empty file. Reads only paths, sizes and modification times."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listings = [
            reader.load(self._glob(feed)).select(
                F.lit(feed).alias("feed"),
                self._source_file().alias("source_file"),
                F.xxhash64("path", "length", "modificationTime").alias("stamp"),
            )
            for feed in FEEDS
            if self._is_present(feed)
        ]
        if not listings:
            return {}
        per_feed = (
            union_all(listings)
            .groupBy("feed")
            .agg(F.count_distinct("source_file"), F.bit_xor("stamp"))
        )
        return {
            feed: FeedFingerprint(count, fingerprint)
            for feed, count, fingerprint in per_feed.collect()
        }

    def _is_present(self, feed: str) -> bool:
        return bool(self._roots.last_name(_places(feed)))

    def _glob(self, feed: str) -> str:
        return (self._roots / _places(feed)).path

    def _source_file(self) -> Column:
        """Extract the source file name, which is the path segment after the feed's directory."""
        num_segments = (self._roots / "feed" / "file").path.count("/") + 1
        encoded_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", num_segments), "/", -1
        )
        return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def _places(feed: str) -> str:
    """Build a glob matching the feed's own directory and its single file in the source system's directory."""
    system, table_name = feed.split("_", 1)
    case_insensitive_glob = re.sub(
        "[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", f"{table_name}.csv"
    )
    return f"{{{feed},source_{system}/{case_insensitive_glob}}}"
