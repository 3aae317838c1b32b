"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from smelthouse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from smelthouse.llm.texts import Words, slice_batches, text_or_empty

MAX_CACHED_WORDS = 1_000_000
_SLICE_BYTES = 8 * 1024**2
_WORDS_PER_CALL = 512
# Latin-1 letters, optionally followed by ASCII punctuation that cannot start a contraction or a special token.
_PUNCTUATED_WORD_PATTERN = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)$"
_PLAIN_WORD_PATTERN = r"^[a-zß-öø-ÿ]+$"
_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    word_by_word: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (over the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. A null or empty text
    produces one piece containing only ``end_id``. Every row is tokenized, including duplicates and rows with a
    null id. Other columns are ignored, and empty input produces no pieces.

    Set ``word_by_word`` for a byte-level BPE tokenizer with end-of-word markers that lowercases, drops whitespace
    and splits letters from punctuation. Each task then encodes each distinct word once and caches the result,
    which produces the same ids several times faster.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoder = encoder or _Encoder(Tokenizer.from_str(tokenizer_json.value))
            ids, counts = (
                encoder.by_word(batch["text"])
                if word_by_word
                else encoder.by_text(batch["text"])
            )
            pieces = _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), end_id),
                counts + 1,
                max_length,
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(
        tokenize_batches,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_length)
    rows = parent_indices(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(counts[rows] - piece_indices * max_length, max_length)
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece)
                for piece in np.split(ids.astype("<u4"), offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
    )


class _Encoder:
    """Encodes a batch of texts into a flat array of token ids and a token count per text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._word_ends = tokenizer, None
        self._forget()

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                np.int32,
            )
            for text in texts
        ]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        return self._from_memory(texts)

    def _from_memory(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        cache_indices = self._places(words.vocabulary.cast(pa.large_string()))[
            words.codes
        ]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
        )

    def _places(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the cache, encoding and caching any missing words."""
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        for pattern, encode in (
            (_PLAIN_WORD_PATTERN, self._plain),
            (_PUNCTUATED_WORD_PATTERN, self._punctuated),
            ("", self._singly),
        ):
            misses = np.flatnonzero(cache_indices < 0)
            misses = misses[
                pc.match_substring_regex(vocabulary.take(misses), pattern).to_numpy(
                    zero_copy_only=False
                )
            ]
            if len(misses):
                words = vocabulary.take(misses)
                ids, lengths = encode(words)
                cache_indices[misses] = len(self._words) + np.arange(len(misses))
                self._words = pa.concat_arrays([self._words, words])
                self._ids, self._lengths = np.append(self._ids, ids), np.append(
                    self._lengths, lengths
                )
        return cache_indices

    def _plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as space-joined text: they need no normalising and have one end-of-word token each."""
        bare_tokenizer = Tokenizer(self._tokenizer.model)
        bare_tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        lines = ([" ".join(batch)] for batch in _batch_words(words))
        encodings = (
            bare_tokenizer.encode_batch_fast(line, add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _punctuated(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._from_memory(
            pc.utf8_lower(
                pc.replace_substring_regex(words, _PUNCTUATED_WORD_PATTERN, r"\1 \2")
            )
        )

    def _singly(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in _batch_words(words):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(lengths)

    @property
    def _ends_word(self) -> np.ndarray:
        if self._word_ends is None:
            suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
            if not suffix:
                raise ValueError("word_by_word needs a tokenizer that marks word ends")
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._word_ends = np.array([token.endswith(suffix) for token in tokens])
        return self._word_ends

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64)


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()
