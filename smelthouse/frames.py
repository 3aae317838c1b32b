"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_entries(
    label_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode each input row into one row per entry, with the entry's name in ``label_col`` and its columns."""
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *[value.alias(column) for column, value in columns.items()],
        )
        for name, columns in entries.items()
    ]
    return F.inline(F.array(*structs))


def count_by(rows: DataFrame, *keys: Column | str, name: str = "n_rows") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects metrics while ``rows`` is written, avoiding a second scan."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[value.alias(name) for name, value in metrics.items()]
        ),
        observation,
    )
