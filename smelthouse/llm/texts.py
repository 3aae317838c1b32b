"""Helpers for processing text in size-bounded Arrow batches on Python workers and splitting it into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smelthouse.llm.arrays import lengths_to_offsets, changes, parent_indices

SLICE_BYTES = 2 * 1024**2


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text, used in place of the full text in comparisons."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def map_texts(
    df: DataFrame, compute_columns: Callable[[pa.Array], Sequence], added_schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_schema``, calling ``compute_columns`` on each batch of texts."""
    passthrough_df = df.drop("text")
    passthrough_columns = passthrough_df.columns
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [
                    *batch.select(passthrough_columns).columns,
                    *compute_columns(batch["text"]),
                ],
                schema=arrow_schema,
            )

    return df.withColumn("text", text_or_empty()).mapInArrow(transform_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with less than ``target_bytes`` of text, not counting each slice's last row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(changes(offsets // target_bytes)), len(batch)]
        ):
            yield batch.slice(start, end - start)
        # Workers are reused, so release Arrow memory that later tasks may need for NumPy.
        pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded so that expensive work runs once per distinct word.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of every word, in text order.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace: space and the control characters from tab to carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty word.
        is_nonempty = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            np.diff(lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]),
        )

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
