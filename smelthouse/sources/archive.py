"""Read and unpack archived deliveries, which store their CSV files as one table with a row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smelthouse.schemas import BIGINT, BRONZE_SCHEMAS, FEEDS, TEXT, table_schema
from smelthouse.sources.csv_feeds import ParseResult, parse_lines, split_by_outcome
from smelthouse.sources.deliveries import Delivery
from smelthouse.sources.tables import Tables
from smelthouse.storage.locations import Location
from smelthouse.storage.sizes import materialize_unless_small

ARCHIVE = "extract_lines"
ARCHIVE_SCHEMA = table_schema(feed=TEXT, file_no=BIGINT, line_no=BIGINT, line_text=TEXT)

LINES_PER_PART = 500_000


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive from ``extract_lines.parquet`` in ``data_dir``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        (Location(spark, data_dir) / f"{ARCHIVE}.parquet").path
    )


def get_archived_data_lines(archive: DataFrame) -> DataFrame:
    """Return ``feed``, ``file_no`` and ``line_text`` for each line, excluding headers and empty lines."""
    headers = materialize_unless_small(
        archive.groupBy("feed", "file_no").agg(F.min("line_no").alias("line_no"))
    )
    non_empty_lines = archive.filter(F.col("line_text") != "")
    return non_empty_lines.join(
        headers, ["feed", "file_no", "line_no"], "left_anti"
    ).drop("line_no")


def archived_lines(archive: DataFrame, feed: str) -> ParseResult:
    """The typed rows and the rejected lines of one feed, without unpacking any file."""
    lines = get_archived_data_lines(archive.filter(F.col("feed") == feed)).select(
        "line_text"
    )
    return split_by_outcome(
        parse_lines(lines, BRONZE_SCHEMAS[feed]), BRONZE_SCHEMAS[feed]
    )


def parse_archived_rows(archive: DataFrame, feed: str) -> DataFrame:
    return archived_lines(archive, feed).accepted


def parse_archived_tables(archive: DataFrame) -> Tables:
    """Return the accepted lines of all six feeds as typed tables."""
    return Tables.opened_together(
        archive.sparkSession, lambda feed: parse_archived_rows(archive, feed)
    )


def unpack_archive(
    archive: DataFrame,
    output_dir: Location,
    lines_per_part: int = LINES_PER_PART,
    compression: str | None = None,
) -> Delivery:
    """Write the archived files to a new ``output_dir`` as a delivery, in UTF-8 with CRLF line endings.

    Files longer than ``lines_per_part`` lines are split into parts so that no task has to hold an entire file.
    A ``compression`` codec such as gzip reduces file size without changing the lines read back.
    """
    part = F.call_function("div", F.col("line_no"), F.lit(lines_per_part))
    lines = archive.filter(F.col("feed").isin(*FEEDS)).withColumn("part", part)
    partition_cols = ["feed", "file_no", "part"]
    (
        lines.unionByName(_replicate_headers(lines))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(output_dir.path, compression, lineSep="\r\n")
    )
    for feed, partition_dir in output_dir.partitions("feed").items():
        partition_dir.move_to(output_dir / feed)
    return Delivery(output_dir)


def parse_file_number(source_file: Column | str) -> Column:
    """Extract the archive's ``file_no`` from the name of a source file written by :func:`unpack_archive`."""
    return F.substring_index(source_file, "=", -1).cast("bigint")


def _replicate_headers(lines: DataFrame) -> DataFrame:
    """Return a copy of each file's header line for every part after the first."""
    part_starts = lines.groupBy("feed", "file_no", "part").agg(
        F.min("line_no").alias("start")
    )
    header_line_no = F.min("start").over(Window.partitionBy("feed", "file_no"))
    later_parts = (
        part_starts.withColumn("line_no", header_line_no)
        .filter("start > line_no")
        .drop("start")
    )
    return lines.drop("part").join(
        materialize_unless_small(later_parts), ["feed", "file_no", "line_no"]
    )
