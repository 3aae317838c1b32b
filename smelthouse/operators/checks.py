"""Generic data quality checks. Each returns its findings as a DataFrame; an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smelthouse.frames import explode_entries, count_by, union_all
from smelthouse.functions.faults import any_violation
from smelthouse.functions.text import is_padded, match_key, padded_side


def count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Count ``n_rows`` per key. String keys are grouped by normalised value and reported as the minimum raw value."""
    if df.schema[key].dataType != StringType():
        return count_by(df, key)
    groups = df.groupBy(match_key(key).alias("_key"))
    return groups.agg(F.min(key).alias(key), F.count("*").alias("n_rows")).drop("_key")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once. On a join result, these reveal fan-out."""
    return count_rows_per_key(df, key).filter(F.col("n_rows") > 1)


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null and duplicate values that violate a primary key constraint on ``key``.

    ``duplicate`` counts a group's non-null keys and ``n_rows`` counts its rows, so they differ only for null keys.
    """
    violations = count_rows_per_key(df, key).filter(
        F.isnull(key) | (F.col("n_rows") > 1)
    )
    n_non_null = F.when(F.isnull(key), 0).otherwise(F.col("n_rows"))
    return violations.select(
        F.col(key).cast("string").alias("key_value"),
        n_non_null.alias("duplicate"),
        "n_rows",
    )


def find_padded_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a leading or trailing space in any of ``columns``."""
    return df.filter(any_violation(*[is_padded(F.col(name)) for name in columns]))


def find_padded_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per padded value, with ``column_name``, ``raw_value`` and the padded ``side``."""
    values = _unpivot_columns(find_padded_rows(df, columns), columns)
    return values.withColumn("side", padded_side(F.col("raw_value"))).dropna(
        subset="side"
    )


def spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` for each distinct ``raw_value`` in the given code columns, including null."""
    return count_by(_unpivot_columns(df, columns), "column_name", "raw_value")


def audit_code_mapping(
    df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct raw value of a code column with the ``mapped_value`` that a cleansing rule produces."""
    mapped_value = rule(F.col("raw_value")).alias("mapped_value")
    return spellings(df, [column]).select(
        "column_name", "raw_value", mapped_value, "n_rows"
    )


def count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return ``check_name``, ``n_rows`` and ``n_violations`` for each violation condition, in a single scan."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
    )
    metrics_by_check = {
        name: {"n_rows": F.col("n_rows"), "n_violations": F.col(name)}
        for name in conditions
    }
    return counts.select(explode_entries("check_name", metrics_by_check))


def count_keys_by_source(sources: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Count rows per ``key``, including null, with one count column named after each source.

    This is a single aggregation over a union. Unlike a chain of outer joins, it needs one shuffle for any number
    of tables, and partial aggregation reduces a hot key to one row per task before that shuffle.
    """
    keys = union_all(
        df.select(key.alias("key"), F.lit(True).alias(name))
        for name, (df, key) in sources.items()
    )
    return keys.groupBy("key").agg(*[F.count(name).alias(name) for name in sources])


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "raw_value")
