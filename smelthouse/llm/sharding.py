"""Resharding a corpus to new capacities while moving as few bytes as possible.

A sharded corpus consists of Parquet files and a manifest that lists them by shard. To reshard it, a minimum-cost
flow from the old sizes to the new capacities determines how many bytes move between each pair of shards. Transfers
are taken from the end of the source shard, as whole files or, where a file must be split, as blocks of identical
texts. Only those files are rewritten. The new manifest references the others in place, and the old one stays valid.

A row's size is the UTF-8 length of its text (null counts as empty) plus 1 for a separator. Ids are not used, so
duplicate rows and rows without an id are treated like any other. A very long text is never split, even if it
overflows its shard. All columns are stored regardless of their names, and empty input gives empty shards.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smelthouse.frames import empty_table
from smelthouse.llm.flows import min_cost_flow
from smelthouse.llm.staging import shuffle_cleanup
from smelthouse.llm.texts import unique_column_name, text_or_empty
from smelthouse.operators.skew import partition_salt
from smelthouse.storage.locations import Location

ROWS_PER_FILE = 50_000
# Blocks of identical texts larger than this fraction of the mean capacity are split to avoid overflowing a shard.
MAX_BLOCK_SHARE = 0.05
_MANIFEST = "manifest.json"


class ShardFile(NamedTuple):
    shard: int
    uri: str
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. Each shard's files are listed in row order."""

    spark: SparkSession
    schema: StructType
    n_shards: int
    files: tuple[ShardFile, ...]

    @classmethod
    def open(cls, folder: Location) -> Shards:
        manifest = json.loads((folder / _MANIFEST).read_text())
        files = tuple(ShardFile(*entry) for entry in manifest["files"])
        return cls(
            folder.spark,
            StructType.fromJson(manifest["schema"]),
            manifest["n_shards"],
            files,
        )

    @property
    def sizes(self) -> list[int]:
        sizes = [0] * self.n_shards
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def even_capacities(self, n_shards: int) -> list[int]:
        """Return capacities that sum to the corpus size and differ by at most one byte."""
        total = sum(self.sizes)
        return [(total + shard) // n_shards for shard in range(n_shards)]

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot`` (contiguous from 0) or replacing columns with those names."""
        row_counts, file_metadata = Counter(), {}
        for file in self.files:
            file_metadata[file] = {
                "shard": file.shard,
                "first_slot": row_counts[file.shard],
            }
            row_counts[file.shard] += file.n_rows
        if not file_metadata:
            placeholders = {"shard": F.lit(0), "slot": F.lit(0).cast("bigint")}
            return empty_table(self.spark, self.schema).withColumns(placeholders)
        rows, meta_col, index_col = self._with_facts(file_metadata)
        shard = F.col(meta_col)["shard"].cast("int")
        slot = F.col(meta_col)["first_slot"] + F.col(index_col)
        return rows.withColumns({"shard": shard, "slot": slot}).drop(
            meta_col, index_col
        )

    def _with_facts(
        self, metadata: dict[ShardFile, dict]
    ) -> tuple[DataFrame, str, str]:
        """Read the given files. Return their rows and the names of the added file metadata and row index columns."""
        rows = self.spark.read.schema(self.schema).parquet(
            *[unquote(file.uri) for file in metadata]
        )
        uri_col, meta_col, index_col = (
            unique_column_name(rows, name) for name in ("uri", "known", "row")
        )
        source = rows.metadataColumn("_metadata")
        lookup = self.spark.createDataFrame(
            pa.table(
                {
                    uri_col: [file.uri for file in metadata],
                    meta_col: list(metadata.values()),
                }
            )
        )
        with_source = rows.select(
            "*",
            source["file_path"].alias(uri_col),
            source["row_index"].alias(index_col),
        )
        return with_source.join(lookup, uri_col).drop(uri_col), meta_col, index_col

    def _publish(self, folder: Location) -> Shards:
        manifest = {
            "schema": self.schema.jsonValue(),
            "n_shards": self.n_shards,
            "files": self.files,
        }
        (folder / _MANIFEST).create_text(json.dumps(manifest))
        return self


def row_size() -> Column:
    return (F.octet_length(text_or_empty()) + 1).cast("bigint")


def write_shards(documents: DataFrame, folder: Location, n_shards: int) -> Shards:
    """Write all rows and columns to a new folder, sharded by text hash with identical texts stored contiguously."""
    shard_col = unique_column_name(documents, "shard")
    text_hash = F.xxhash64(text_or_empty())
    salt_col = unique_column_name(documents, "tie")
    sharded = documents.withColumns(
        {
            shard_col: F.pmod(text_hash, F.lit(n_shards)),
            salt_col: partition_salt(documents.sparkSession),
        }
    )
    files = _write_shard_files(
        sharded.orderBy(shard_col, text_hash, salt_col).drop(salt_col),
        shard_col,
        folder / "dealt",
    )
    return Shards(
        documents.sparkSession, documents.schema.toNullable(), n_shards, tuple(files)
    )._publish(folder)


def reshard(
    shards: Shards,
    capacities: Sequence[int],
    folder: Location,
    costs: np.ndarray | None = None,
) -> Shards:
    """Reshard the corpus to the given capacities, writing the affected files and the manifest to a new folder.

    ``costs`` is the per-byte cost from each old shard to each new one; by default staying is free and all moves
    cost the same. Blocks are never split, so a shard may miss its planned size by half a block per transfer.
    """
    costs = (
        1 - np.eye(shards.n_shards, len(capacities), dtype=int)
        if costs is None
        else costs
    )
    plans = dict(
        _file_plans(shards.files, min_cost_flow(shards.sizes, capacities, costs))
    )
    files = [file for file, plan in plans.items() if plan["targets"] == [file.shard]]
    to_split = {file: plan for file, plan in plans.items() if len(plan["targets"]) > 1}
    to_move = {
        file: plan
        for file, plan in plans.items()
        if file not in to_split and plan["targets"] != [file.shard]
    }

    max_block_size = MAX_BLOCK_SHARE * sum(capacities) / len(capacities)
    for subfolder, affected in (("moved", to_move), ("cut", to_split)):
        if affected:
            rows, plan_col, index_col = shards._with_facts(affected)
            target = (
                _block_target(F.col(plan_col), F.col(index_col), max_block_size)
                if affected is to_split
                else F.col(plan_col)["targets"][0]
            )
            shard_col = unique_column_name(rows, "shard")
            files += _write_shard_files(
                rows.withColumn(shard_col, target).drop(plan_col, index_col),
                shard_col,
                folder / subfolder,
            )
    return Shards(shards.spark, shards.schema, len(capacities), tuple(files))._publish(
        folder
    )


def _file_plans(
    files: Sequence[ShardFile], flow: np.ndarray
) -> Iterator[tuple[ShardFile, dict]]:
    """Yield each file with its target shards and their end offsets in bytes. A shard's retained bytes come first."""
    shard_offsets = Counter()
    for file_index, file in enumerate(files):
        targets = sorted(
            np.flatnonzero(flow[file.shard]).tolist(),
            key=lambda target: target != file.shard,
        )
        ends = np.cumsum(flow[file.shard, targets]) - shard_offsets[file.shard]
        overlapping = slice(
            np.searchsorted(ends, 0, side="right"),
            np.searchsorted(ends, file.n_bytes) + 1,
        )
        yield file, {
            "file": file_index,
            "targets": targets[overlapping],
            "ends": ends[overlapping].tolist(),
        }
        shard_offsets[file.shard] += file.n_bytes


def _block_target(plan: Column, row_index: Column, max_block_size: float) -> Column:
    """Return the target shard whose byte range in the file contains the midpoint of the row's block.

    Texts are sorted longest first, so that split points fall among short texts, close to the planned offsets.
    """
    size = row_size()
    text_hash = F.xxhash64(text_or_empty())
    file_window = Window.partitionBy(plan["file"])
    block_window = file_window.orderBy(size.desc(), text_hash)
    block_size = F.sum(size).over(
        block_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    row_midpoint = (
        F.sum(size).over(file_window.orderBy(size.desc(), text_hash, row_index))
        - size / 2
    )
    midpoint = F.when(
        block_size <= max_block_size, F.sum(size).over(block_window) - block_size / 2
    ).otherwise(row_midpoint)
    ends_after = F.zip_with(
        plan["ends"],
        F.array_repeat(midpoint, F.size(plan["ends"])),
        lambda end, mid: end > mid,
    )
    return plan["targets"][F.array_position(ends_after, True) - 1]


def _write_shard_files(
    rows: DataFrame, shard: str, folder: Location
) -> list[ShardFile]:
    """Write rows partitioned by shard and return file statistics. Only one row per file is collected to the driver."""
    with shuffle_cleanup(rows.sparkSession):
        rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            shard
        ).parquet(folder.path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    files = written.groupBy(shard, written.metadataColumn("_metadata")["file_path"])
    return sorted(
        ShardFile(*file)
        for file in files.agg(F.count("*"), F.sum(row_size())).collect()
    )
