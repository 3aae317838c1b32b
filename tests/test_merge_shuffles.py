"""Tests for shuffle behavior when merging into large tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from smelthouse.functions.text import match_key
from smelthouse.incremental import merge
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.schemas import SALES
from smelthouse.sources.archive import read_archive, unpack_archive
from tests.support import to_multiset, explain_plan


@pytest.mark.usefixtures("as_if_huge")
def test_merge_excludes_unaffected_rows_from_join(spark):
    existing_rows = (
        [(f"on{n} ", 0) for n in range(5_000)] + [(None, 0)] * 2 + [("on7 ", 0)]
    )
    incoming_rows = [(f"ON{n}", 1) for n in range(4_900, 5_200)] * 2
    input_dfs = [
        spark.createDataFrame(rows, "number string, version int")
        for rows in (existing_rows, [*incoming_rows, (None, 1)])
    ]
    with mock.patch.object(merge, "enrich", wraps=enrich) as enrich_spy:
        merged_df = merge.merge_by_key(*input_dfs, match_key("number"))
    assert 100 <= enrich_spy.call_args.args[0].count() < 300
    assert to_multiset(merged_df) == to_multiset(
        existing_rows[:4_900] + existing_rows[5_000:] + incoming_rows
    )


@pytest.mark.usefixtures("as_if_huge")
def test_two_lookups_on_same_key_shuffle_input_once(spark):
    df = spark.range(60).selectExpr("if(id < 20, 6, nullif(id, 30)) AS id")
    join_key = F.col("id")
    by2_df, by3_df = (
        spark.range(0, 60, step).selectExpr("id", f"-id AS by{step}") for step in (2, 3)
    )
    joined_df = enrich(
        df,
        Lookup(by2_df, join_key, join_key, ["by2"]),
        Lookup(by3_df, join_key, join_key, ["by3"]),
    )
    assert len(re.findall(r"\(\d+\) Exchange", explain_plan(joined_df))) == 3
    assert to_multiset(joined_df) == to_multiset(
        df.join(by2_df, "id", "left").join(by3_df, "id", "left")
    )


def test_compressed_delivery_matches_uncompressed(spark, awkward_dir, folder):
    archive = read_archive(spark, awkward_dir)
    uncompressed = unpack_archive(archive, folder / "plain")
    compressed = unpack_archive(archive, folder / "packed", compression="gzip")
    assert to_multiset(compressed.read(SALES)) == to_multiset(uncompressed.read(SALES))
