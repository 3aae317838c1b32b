from __future__ import annotations

import bisect
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from smelthouse.llm.packing import assemble_sequences, pack_pieces
from smelthouse.llm.queries import TOKENIZER_FILE
from smelthouse.llm.tokens import token_pieces
from tests.llm.corpora import documents, read_input_rows, make_edge_case_rows
from tests.support import to_multiset

END_OF_WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
BYTE_BPE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_idx) if bin_idx < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets and end <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    ("file", "word_by_word"),
    [(END_OF_WORD_TOKENIZER_PATH, True), (BYTE_BPE_TOKENIZER_PATH, False)],
    ids=["by word", "by text"],
)
def test_token_chunks_match_full_text_tokenization(
    spark, small_dir, file, word_by_word
):
    rng = random.Random(5)
    parts = [
        *"aZéÉßÿΣİJ̌́  \x1c\x85'st.,!?-<|7 \n",
        " Word",
        "<|endoftext|>",
        "'ll",
        "  ",
    ]
    rows = (
        read_input_rows(small_dir)
        + make_edge_case_rows()
        + [(n, "".join(rng.choices(parts, k=60))) for n in range(500)]
    )
    tokenizer = Tokenizer.from_file(file)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_idx, start in enumerate(range(0, len(token_ids), 64)):
            chunk = token_ids[start : start + 64]
            expected.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    len(chunk),
                    zlib.crc32(np.array(chunk, "<u4")),
                    tuple(chunk),
                )
            )
    actual = token_pieces(
        documents(spark, rows), file, 64, end_id=0, word_by_word=word_by_word
    ).collect()
    assert to_multiset((*row[:-1], tuple(row.ids)) for row in actual) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0)
        .lognormal(3.5, 1, 3_000)
        .clip(1, 128)
        .astype(int)
        .tolist(),
        [70] * 40 + [29] * 900 + [1] * 2_000,
    ],
    ids=["mixed", "few lengths"],
)
def test_packing_is_contiguous_and_as_efficient_as_best_fit_decreasing(spark, lengths):
    packed_rows = pack_pieces(
        spark.createDataFrame([(n,) for n in lengths], "length int"), 128
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_valid_sequences(packed_rows, 128) <= 1.002 * best_fit_decreasing(
        lengths, 128
    )


def test_assigns_best_fit_sequence_and_returns_nulls_for_invalid_lengths(spark):
    lengths = {1: 6, 2: 8, 3: 7, 4: 3, 5: None, 6: 0, 7: 11}
    rows = [
        (doc_id, length, [doc_id] * (length or 0), "mine", "old")
        for doc_id, length in lengths.items()
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id int, length int, ids array<int>, item string, offset string"
    )
    packed_df = pack_pieces(chunks_df, 10)
    unassigned_df = packed_df.filter("sequence_id IS NULL AND offset IS NULL").select(
        "doc_id", "item"
    )
    assert to_multiset(unassigned_df) == to_multiset(
        [(5, "mine"), (6, "mine"), (7, "mine")]
    )
    sequences = sorted(row[1:] for row in assemble_sequences(packed_df).collect())
    assert sequences == [
        ([1] * 6, [1], [0]),
        ([2] * 8, [2], [0]),
        ([3] * 7 + [4] * 3, [3, 4], [0, 7]),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            token_pieces(
                documents(spark, []), END_OF_WORD_TOKENIZER_PATH, 64, end_id=0
            ),
            64,
        ).collect()
        == []
    )
