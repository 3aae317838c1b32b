"""Spark job for exact substring deduplication across documents.

Each task sorts the anchored suffixes of a few megabytes of text at a time, partitions each sorted run by bucket,
and shuffles the pieces front-coded. The reducer for a bucket merges them with loser trees. As in the multi-level
string sort of Kurpicz, Mehnert, Sanders and Schimek (2024), each shuffle has a bounded fan-out, so a large corpus
goes through several shuffles. The size of each run, merge and tree is therefore independent of the corpus size;
only their number grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by, union_all
from smelthouse.llm.arrays import changes
from smelthouse.llm.staging import shuffle_cleanup
from smelthouse.llm.suffixes.anchoring import Anchoring
from smelthouse.llm.suffixes.loser_trees import as_strings, common_prefixes
from smelthouse.llm.suffixes.repeats import (
    repeated_windows,
    merge_spans,
    deduplicate_run,
)
from smelthouse.llm.suffixes.runs import FrontCoder, Run
from smelthouse.llm.texts import slice_batches, utf8_bytes, text_or_empty
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.storage.scratch import (
    pin,
    materialize_with_aggregate,
    new_scratch_folder,
)
from smelthouse.storage.splits import PartitionSpec

MAX_HOT_SEEDS = 100_000
# Expected count, in the hot-seed sample, of a seed that has a quarter of a run's worth of suffixes.
_HOT_SAMPLE_COUNT = 64
_SCAN_BYTES = 2**16
_NUM_PASSES = 32
_PIECES_SCHEMA = "bucket bigint, lane bigint, suffixes binary, settled binary"
_SPANS_SCHEMA = "doc_id bigint, variant bigint, start int, end int"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    seed: int = 20,
    run_size: int = 300_000,
    fan_out: int = 512,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end`` as UTF-8 byte offsets) and ``kept``, the remaining bytes, which may be cut mid-character. Substrings
    are matched against the original input and never cross document boundaries. Repeats within a document are
    retained, and rows that share an id are not deduplicated against each other. Rows with a null id are excluded
    from matching and keep all their bytes. Null text is treated as empty. Long texts are matched in full, other
    columns are ignored, and empty input produces an empty result.

    The remaining parameters only affect performance. A longer ``seed`` reduces skew but sorts more suffixes;
    ``run_size`` is the approximate number of suffixes a task holds; ``fan_out`` caps the pieces per run.
    """
    texts, distinct_texts = _with_variants(documents)
    with shuffle_cleanup(documents.sparkSession):
        spans = pin(
            _find_spans_to_remove(
                distinct_texts.dropna(subset="doc_id"),
                Anchoring(window, seed),
                run_size,
                fan_out,
            )
        )
    join_key = F.concat_ws(":", "doc_id", "variant")
    texts_with_spans = enrich(
        texts, Lookup(spans, join_key, join_key, ["spans"], unique=True)
    ).select(
        "doc_id",
        F.col("text").cast("binary").alias("data"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    remaining_bytes = _bytes_outside_spans(F.col("data"), F.col("spans")).alias("kept")
    return texts_with_spans.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        remaining_bytes,
    )


def _with_variants(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows and the deduplicated rows, each with ``doc_id``, ``variant`` and ``text``.

    ``variant`` distinguishes texts that share an id. It is 0 for a unique id, which adds almost no shuffle cost.
    """
    id_counts = count_by(documents, "doc_id").dropna()
    duplicate_ids, n_duplicate_ids = materialize_with_aggregate(
        id_counts.filter(F.col("n_rows") > 1), F.count("*")
    )
    texts = enrich(
        documents.select(F.col("doc_id").cast("bigint"), text_or_empty()),
        Lookup.by("doc_id", duplicate_ids),
    )
    is_ambiguous = F.isnotnull("n_rows") | F.isnull("doc_id")
    texts = texts.select(
        "doc_id",
        F.when(is_ambiguous, F.xxhash64("text")).otherwise(0).alias("variant"),
        "text",
    )
    return texts, (
        texts.filter("variant = 0").union(texts.filter("variant != 0").distinct())
        if n_duplicate_ids
        else texts
    )


def _find_spans_to_remove(
    texts: DataFrame, anchoring: Anchoring, run_size: int, fan_out: int
) -> DataFrame:
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_runs = max(2 * n_bytes / (anchoring.reach + 2) / run_size, 2)
    levels = math.ceil(math.log(n_runs, fan_out))
    anchoring = replace(anchoring, hot_seeds=_hot_seeds(texts, anchoring, run_size))
    sorter = _MergeSort(
        anchoring, run_size, levels, fan_out=math.ceil(n_runs ** (1 / levels))
    )

    # Sort each partition first so that a retried task emits exactly the same pieces.
    pieces = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        sorter.first_pieces, _PIECES_SCHEMA
    )
    spans = (
        sorter.finish(pieces) if levels == 1 else _finish_sort_in_passes(sorter, pieces)
    )
    grouped_spans = spans.repartition("doc_id", "variant").groupBy("doc_id", "variant")
    return grouped_spans.agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    ).mapInArrow(
        _merge_spans_per_text,
        "doc_id bigint, variant bigint, spans array<struct<start: int, end: int>>",
    )


def _finish_sort_in_passes(sorter: _MergeSort, pieces: DataFrame) -> DataFrame:
    """Shuffle a few buckets per pass, so that only one full copy of the suffixes is on disk."""
    spark, span_dfs = pieces.sparkSession, []
    partition_spec = PartitionSpec("wave", F.col("bucket") % _NUM_PASSES, coarse=True)
    for folder in partition_spec.write(
        pieces, new_scratch_folder(spark, "suffixes")
    ).values():
        span_dfs.append(
            pin(sorter.finish(spark.read.schema(_PIECES_SCHEMA).parquet(folder.path)))
        )
        folder.remove()
    return union_all(span_dfs or [spark.createDataFrame([], _SPANS_SCHEMA)])


@dataclass(frozen=True)
class _MergeSort:
    """Stages of the distributed merge sort. Before the last shuffle, each bucket is sub-partitioned into lanes."""

    anchoring: Anchoring
    run_size: int
    levels: int
    fan_out: int
    level: int = 0

    def first_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for run, resolved_spans in _sorted_runs(batches, self.anchoring, self.run_size):
            yield self._pieces(run, [resolved_spans])

    def finish(self, pieces: DataFrame) -> DataFrame:
        """Shuffle and merge the pieces through all remaining levels, and return the spans to remove."""
        groups = pieces.groupBy("bucket", "lane")
        next_level = replace(self, level=self.level + 1)
        if next_level.level == self.levels:
            return groups.applyInArrow(lambda group: self.spans(group), _SPANS_SCHEMA)
        return next_level.finish(
            groups.applyInArrow(
                lambda group: next_level.next_pieces(group), _PIECES_SCHEMA
            )
        )

    def next_pieces(self, pieces: pa.Table) -> pa.Table:
        run, resolved_spans = deduplicate_run(*self._merged(pieces), self.anchoring)
        return pa.table(
            self._pieces(run, [resolved_spans, _decode_resolved_spans(pieces)])
        )

    def spans(self, pieces: pa.Table) -> pa.Table:
        repeated_spans = repeated_windows(*self._merged(pieces), self.anchoring)
        doc_id, variant, start, end = np.concatenate(
            [repeated_spans, _decode_resolved_spans(pieces)]
        ).T
        return pa.table(
            {
                "doc_id": doc_id,
                "variant": variant,
                "start": np.int32(start),
                "end": np.int32(end),
            }
        )

    def _merged(self, pieces: pa.Table) -> tuple[Run, np.ndarray]:
        return FrontCoder(self.anchoring).merge(sorted(pieces["suffixes"].to_pylist()))

    def _pieces(self, run: Run, resolved_spans: list[np.ndarray]) -> pa.RecordBatch:
        """Partition a run by bucket, attaching the already resolved spans to one of the pieces."""
        buckets = (
            self.anchoring.routes(run.keys)
            % np.uint64(self.fan_out ** (self.level + 1))
        ).view(np.int64)
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(changes(buckets[order]))
        coder = FrontCoder(self.anchoring)
        encoded = [
            coder.encode(run.take(rows)) for rows in np.split(order, bucket_starts[1:])
        ]
        piece_hashes = np.array([xxhash.xxh32_intdigest(piece) for piece in encoded])
        span_payloads = [b""] * len(encoded)
        span_payloads[piece_hashes[0] % len(encoded)] = merge_spans(
            resolved_spans
        ).tobytes()
        lanes = piece_hashes % self.fan_out ** (self.levels - self.level - 1)
        piece_buckets = buckets[order[bucket_starts]]
        return pa.record_batch(
            {
                "bucket": piece_buckets,
                "lane": lanes,
                "suffixes": encoded,
                "settled": span_payloads,
            }
        )


def _decode_resolved_spans(pieces: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(pieces["settled"].to_pylist()), np.int64).reshape(
        -1, 4
    )


def _sorted_runs(
    batches: Iterable[pa.RecordBatch], anchoring: Anchoring, run_size: int
) -> Iterator[tuple[Run, np.ndarray]]:
    """Yield sorted, deduplicated runs of about ``run_size`` suffixes, each with the spans of its duplicates."""
    suffix_chunks = _scan_suffixes(batches, anchoring)
    while run := _next_run(suffix_chunks, run_size):
        run, resolved_spans = deduplicate_run(run, common_prefixes(run.keys), anchoring)
        yield run, resolved_spans


def _next_run(
    suffix_chunks: Iterator[tuple[np.ndarray, ...]], run_size: int
) -> Run | None:
    chunks, size = [], 0
    while size < run_size and (chunk := next(suffix_chunks, None)):
        chunks.append(chunk)
        size += len(chunk[0])
    if not size:
        return None
    keys, doc_ids, variants, positions = map(np.concatenate, zip(*chunks, strict=True))
    del chunks
    order = np.argsort(as_strings(keys), kind="stable")
    return Run(keys, doc_ids, variants, np.arange(size + 1), positions).take(order)


def _scan_suffixes(
    batches: Iterable[pa.RecordBatch], anchoring: Anchoring
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield keys, document ids, variants and positions per chunk of text. A chunk may be part of a document."""
    for batch in slice_batches(batches):
        data, offsets = utf8_bytes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        for start in range(0, len(data), _SCAN_BYTES):
            keys, anchors = anchoring.suffixes(
                data[start : start + _SCAN_BYTES + anchoring.window - 1],
                offsets - start,
            )
            rows = np.searchsorted(offsets, anchors + start, side="right") - 1
            yield keys, doc_ids[rows], variants[rows], anchors + start - offsets[rows]


def _hot_seeds(texts: DataFrame, anchoring: Anchoring, run_size: int) -> np.ndarray:
    """Sample the texts to find skewed seeds that prefix too many distinct suffixes. Only affects partitioning."""

    def extract_seed_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run, _ in _sorted_runs(batches, anchoring, run_size):
            yield pa.record_batch(
                {"seed": anchoring.seed_hashes(run.keys).view(np.int64)}
            )

    sample = texts.sample(fraction=min(4 * _HOT_SAMPLE_COUNT / run_size, 1.0), seed=0)
    frequent_seeds = count_by(
        sample.mapInArrow(extract_seed_hashes, "seed bigint"), "seed"
    ).filter(F.col("n_rows") >= _HOT_SAMPLE_COUNT)
    top_seeds = (
        frequent_seeds.orderBy(F.desc("n_rows"), "seed").limit(MAX_HOT_SEEDS).collect()
    )
    return np.array([row.seed for row in top_seeds], np.int64).view(np.uint64)


def _merge_spans_per_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["spans"].value_parent_indices().to_numpy()
        starts, ends = (
            column.to_numpy() for column in batch["spans"].flatten().flatten()
        )
        rows, _, starts, ends = merge_spans(
            [np.column_stack([rows, np.zeros_like(rows), starts, ends])]
        ).T
        spans = pa.StructArray.from_arrays(
            [np.int32(starts), np.int32(ends)], ["start", "end"]
        )
        span_lists = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(batch) + 1)), spans
        )
        yield batch.set_column(2, "spans", span_lists)


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` not covered by ``spans``, which must be sorted."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    # Casting between binary and string is lossless, and lets array_join concatenate the gaps in linear time.
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
