"""Small synthetic corpora and edge-case rows for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "Place",
        "keep_id",
        "kept",
        "spans",
        "variant",
        "copies",
        "draw",
        "rate",
        "node",
        "row",
        "score",
    ),
    *(
        "anchors",
        "range",
        "item",
        "length",
        "uri",
        "known",
        "tie",
        "owner",
        "n_rows",
        "_metadata",
        "_join_key",
    ),
)


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return null and empty texts, null and duplicate IDs, duplicate rows, control characters and a very long text."""
    duplicate_text = generate_text(901, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, generate_text(902, 30)),
        (None, duplicate_text),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_text(903, 40)),
        (-5, "one"),
        (2**62, "One  TWO"),
        (9005, "\0" * 120),
        (9006, "漢字かな交じり文 🙂 é İß " * 12),
        (9007, "x" * 5_000),
        (9008, generate_text(904, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with those used by the operators."""
    ids, texts = list(zip(*rows, strict=True)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(table).repartition(n_partitions).select("*", *extra_cols)
    )


def read_input_rows(data_dir: str) -> list[Row]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def collect_passthrough_rows(df: DataFrame) -> list[Row]:
    """Assert that ``df`` preserves all columns from :func:`documents` and return its ``(doc_id, text)`` pairs."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = df.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return [row[:2] for row in rows]
