from __future__ import annotations

from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    replace_random_words,
)
from tests.llm.test_packing import count_valid_sequences
from tests.support import to_multiset, list_materialized_tables


def write_corpus(output_dir, small_dir: str, rows: list[dict]) -> str:
    table = pa.Table.from_pylist(rows, pq.read_schema(f"{small_dir}/documents.parquet"))
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("mine", len(table)))
    pq.write_table(table, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    base_rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    longest = max(base_rows, key=lambda row: row["n_chars"])
    injected_rows = [
        (5001, longest["text"]),
        (5002, replace_random_words(longest["text"], 0, 5)),
    ]
    injected_rows += [(5003, "12345"), (5004, "чужие слова")]
    rows = base_rows + [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_rows + make_edge_case_rows()
    ]
    stage_inputs = {}
    initial_tables = list_materialized_tables(spark)

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == [*base_rows[0], *CONFLICTING_COLUMN_NAMES]
            assert len(list_materialized_tables(spark) - initial_tables) == min(
                len(stage_inputs), 1
            )
            stage_inputs[name] = docs.select("doc_id", "text").collect()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    with mock.patch.object(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    ):
        packed = corpus_pipeline.run(
            spark, write_corpus(tmp_path, small_dir, rows)
        ).collect()

    assert len(list_materialized_tables(spark) - initial_tables) == 1
    raw_ids, identified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        {doc_id for doc_id, _ in stage_rows} for stage_rows in stage_inputs.values()
    )
    assert {5003, 5004, 9001, 9002, 9003} <= raw_ids - identified_ids and {
        row["doc_id"] for row in base_rows
    } <= identified_ids
    assert sorted(text for _, text in stage_inputs["near_dedup"]) == sorted(
        {text for _, text in stage_inputs["exact_dedup"]}
    )
    assert (
        longest["doc_id"] not in exact_dedup_ids
        and 5002 in exact_dedup_ids - near_dedup_ids
        and 5001 in near_dedup_ids
    )
    assert mixed_ids < near_dedup_ids and len(stage_inputs["packing"]) > len(
        set(stage_inputs["packing"])
    )
    assert to_multiset(
        (row.doc_id,) for row in packed if row.piece == 0
    ) == to_multiset((doc_id,) for doc_id, _ in stage_inputs["packing"])
    assert (
        count_valid_sequences(packed, 2048)
        <= sum(row.length for row in packed) / 2048 * 1.02 + 1
    )


def test_language_filter_drops_mislabelled_texts_even_when_duplicated(
    spark, small_dir, tmp_path
):
    base_rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    # Synthetic mislabelled texts. Neither their own labels nor their duplicates should get them past the filter.
    foreign_texts = [
        "чужие слова под ложной меткой",
        *["ξένες λέξεις με λάθος ετικέτα"] * 8,
    ]
    rows = base_rows + [
        {"doc_id": 5000 + n, "text": text, "lang": "en"}
        for n, text in enumerate(foreign_texts)
    ]
    corpus_dir = write_corpus(tmp_path, small_dir, rows)
    filtered_df = corpus_pipeline.identify_languages(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert to_multiset(filtered_df.select("doc_id").collect()) == to_multiset(
        (row["doc_id"],) for row in base_rows
    )


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, small_dir, [])).collect()
        == []
    )
