"""Partitioning schemes that let a table's partitions be replaced independently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.storage.locations import Location
from smelthouse.storage.sizes import estimate_size_bytes

YEAR = "year"
UNDATED_PARTITION = "undated"

TABLE_CODEC = "zstd"

MIN_BUCKETS = 8
MAX_BUCKETS = 16_384
BYTES_PER_BUCKET = 256 * 1024**2


@dataclass(frozen=True)
class PartitionSpec:
    """A partitioning scheme that writes rows to ``<label>=<part>`` folders.

    ``part`` must be non-null and low-cardinality, with path-safe values. Set ``coarse`` when there are so few
    partitions that every task can write to all of them, which avoids a shuffle. ``codec`` defaults to the
    session's compression codec.
    """

    label: str
    part: Column
    coarse: bool = False
    codec: str | None = None

    def write(self, rows: DataFrame, folder: Location) -> dict[str, Location]:
        """Write ``rows`` to a new folder and return the subfolder of each non-empty partition."""
        output_df = rows.withColumn(self.label, self.part)
        if not self.coarse:
            # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
            output_df = output_df.hint("rebalance", self.label)
        output_df.write.partitionBy(self.label).parquet(
            folder.path, compression=self.codec
        )
        return folder.partitions(self.label)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows`` as strings."""
        return {
            value
            for (value,) in rows.select(self.part.cast("string")).distinct().collect()
        }


def partition_by_year(date_col: str) -> PartitionSpec:
    year = F.coalesce(F.year(date_col).cast("string"), F.lit(UNDATED_PARTITION))
    return PartitionSpec(YEAR, year, coarse=True, codec=TABLE_CODEC)


def partition_by_month(date_col: str) -> PartitionSpec:
    """Return a spec with monthly partitions named ``yyyyMM``."""
    return PartitionSpec(
        "month",
        F.coalesce(
            (F.year(date_col) * 100 + F.month(date_col)).cast("string"),
            F.lit(UNDATED_PARTITION),
        ),
    )


def partition_by_hash(key: Column, num_buckets: int) -> PartitionSpec:
    return PartitionSpec("bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)))


def choose_bucket_count(rows: DataFrame) -> int:
    """Choose a hash bucket count from the estimated table size. It must stay fixed for the table's lifetime."""
    return min(
        max(MIN_BUCKETS, estimate_size_bytes(rows) // BYTES_PER_BUCKET), MAX_BUCKETS
    )
