from __future__ import annotations

from collections import defaultdict
from itertools import permutations
from unittest import mock

import numpy as np
import pytest

from smelthouse.llm import sharding
from smelthouse.llm.flows import min_cost_flow
from smelthouse.llm.sharding import Shards, reshard, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_passthrough_rows,
    generate_text,
)
from tests.support import to_multiset


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def validate_and_collect_shards(shards: Shards) -> list:
    """Collect all rows, asserting that slots are contiguous and shard sizes match the manifest."""
    rows = shards.read().collect()
    for shard, n_bytes in enumerate(shards.sizes):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(size(row.text) for row in shard_rows) == n_bytes
    return rows


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 4, 5)
    targets = rng.integers(0, 4, 6)
    costs = rng.integers(0, 9, (4, 4))
    supplies = np.bincount(sources, minlength=4)
    capacities = np.bincount(targets, minlength=4)
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, assignment].sum() for assignment in set(permutations(targets, 5))
    )


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        min_cost_flow([5], [2, 2], np.zeros((1, 2)))


@pytest.mark.parametrize("n_shards", [7, 3])
def test_reshard_minimizes_data_movement_and_reuses_unchanged_files(
    spark, folder, n_shards
):
    rows = [(n, generate_text(n % 900, 5 + n % 900 % 40)) for n in range(1_000)]
    with mock.patch.object(sharding, "ROWS_PER_FILE", 60):
        old = write_shards(documents(spark, rows), folder / "old shards%", 4)
    capacities = old.even_capacities(n_shards)
    new = reshard(old, capacities, folder / "new")
    assert Shards.open(folder / "new") == new

    old_shard_by_id = {
        row.doc_id: row.shard for row in validate_and_collect_shards(old)
    }
    new_rows = validate_and_collect_shards(new)
    assert to_multiset((row.doc_id, row.text) for row in new_rows) == to_multiset(rows)
    assert new.sizes == pytest.approx(capacities, rel=0.03)
    min_moved_bytes = sum(old.sizes) - sum(map(min, old.sizes, capacities))
    assert sum(
        size(row.text) for row in new_rows if row.shard != old_shard_by_id[row.doc_id]
    ) == pytest.approx(min_moved_bytes, rel=0.02)
    rewritten_bytes = sum(file.n_bytes for file in old.files if file not in new.files)
    assert (
        rewritten_bytes
        <= min_moved_bytes + 4 * max(file.n_bytes for file in old.files)
        < sum(old.sizes)
    )


def test_reshard_colocates_duplicates_unless_they_exceed_shard_capacity(spark, folder):
    rows = [(0, generate_text(0, 20))] * 1_000 + [
        (n, generate_text(1 + n % 700, 20)) for n in range(2_100)
    ]
    old = write_shards(documents(spark, rows), folder / "old", 1)
    new = reshard(old, old.even_capacities(8), folder / "new")
    shards_by_text = defaultdict(set)
    for row in validate_and_collect_shards(new):
        shards_by_text[row.text].add(row.shard)
    assert new.sizes == pytest.approx(old.even_capacities(8), rel=0.02)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(0, 20)
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_reshard_preserves_all_rows_and_columns(spark, folder, rows):
    old = write_shards(
        documents(spark, rows).selectExpr("*", "'mine' AS shard"), folder / "old", 2
    )
    new = reshard(old, old.even_capacities(5), folder / "new")
    assert len(validate_and_collect_shards(new)) == len(rows)
    assert to_multiset(
        collect_passthrough_rows(new.read().drop("shard", "slot"))
    ) == to_multiset(rows)
