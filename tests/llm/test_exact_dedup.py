from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from unittest import mock

import duckdb
import pytest

from smelthouse.llm import exact_dedup, queries
from smelthouse.llm.exact_dedup import (
    drop_exact_duplicates,
    label_exact_duplicates,
    misra_gries,
)
from tests.llm.corpora import documents, make_edge_case_rows, collect_passthrough_rows
from tests.support import to_multiset, explain_plan

ROWS = [
    *make_edge_case_rows(),
    *[(n, "hot" if n % 3 == 0 else f"text {n % 40}") for n in range(150)],
    (None, "hot"),
    (1, "Hot "),
]
ROWS += [(None, "only without ids")] * 60


def expected_duplicate_groups(rows) -> dict[str, tuple[int | None, int]]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(ids, key=lambda n: -math.inf if n is None else n), len(ids))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize(("rows", "counters"), [(ROWS, 5), (ROWS, 1024), ([], 5)])
def test_keeps_max_id_per_text_regardless_of_counter_limit(spark, rows, counters):
    groups = expected_duplicate_groups(rows)
    expected_labels = [
        (
            doc_id,
            *groups[text],
            doc_id == groups[text][0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    ]
    assert to_multiset(
        label_exact_duplicates(documents(spark, rows), counters)
    ) == to_multiset(expected_labels)

    deduped_df = drop_exact_duplicates(documents(spark, rows), counters)
    expected = [(keep_id, text) for text, (keep_id, _) in groups.items()]
    assert to_multiset(
        (doc_id, text or "") for doc_id, text in collect_passthrough_rows(deduped_df)
    ) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", explain_plan(deduped_df))


def test_merged_summaries_count_heavy_hitters_within_error_bound(spark):
    rng, counters = random.Random(1), 9
    values = [int(rng.paretovariate(0.7)) for _ in range(4_000)]
    df = spark.createDataFrame(
        [(n // 400, value) for n, value in enumerate(values)],
        "block int, digest bigint",
    )
    with mock.patch.object(exact_dedup, "MERGE_FAN_IN", 3):
        summary = dict(misra_gries(df, 10, counters).collect())
    assert 0 < len(summary) <= counters
    for value, count in Counter(values).items():
        assert count - len(values) / (counters + 1) <= summary.get(value, 0) <= count


def test_exact_duplicates_query_matches_reference_sql(spark, medium_dir):
    table = duckdb.connect().read_parquet(f"{medium_dir}/documents.parquet")
    expected = table.query("documents", queries.EXACT_DUPLICATES_SQL).fetchall()
    assert to_multiset(queries.exact_copies(spark, medium_dir)) == to_multiset(expected)
