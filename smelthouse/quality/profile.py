"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from smelthouse.frames import count_by, union_all
from smelthouse.functions.money import total
from smelthouse.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP
from smelthouse.storage.scratch import pin
from smelthouse.storage.tasks import limit_task_size

# All columns are unpivoted into one table, with a value column per data type to preserve each type's sort order.
_VALUE_COLUMN_TYPES = {"number": BIGINT, "text": TEXT, "day": DATE, "moment": TIMESTAMP}
_VALUE_COLUMN_BY_TYPE = {INT: "number"} | {
    data_type: name for name, data_type in _VALUE_COLUMN_TYPES.items()
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row, null and exact distinct counts, min and max values, and max string length of every column.

    Each table is scanned once, and values are pre-aggregated before the only large shuffle.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    unpivoted_df = union_all(
        df.select(
            F.inline(
                F.array(
                    *[
                        _cell(columns.index((table, field)), field)
                        for field in df.schema
                    ]
                )
            )
        )
        for table, df in tables.items()
    )
    # Add one placeholder row per column so that empty tables still appear in the profile.
    placeholders_df = unpivoted_df.sparkSession.range(
        len(columns), numPartitions=1
    ).select(F.col("id").cast("int"))
    value_counts_df = union_all(
        [
            count_by(unpivoted_df, "column", *_VALUE_COLUMN_TYPES),
            placeholders_df.toDF("column"),
        ]
    )
    has_value = F.greatest(*map(F.isnotnull, _VALUE_COLUMN_TYPES))
    profile_df = (
        value_counts_df.groupBy("column")
        .agg(
            F.get(F.lit([table for table, _ in columns]), "column").alias("table_name"),
            F.get(F.lit([field.name for _, field in columns]), "column").alias(
                "column_name"
            ),
            total("n_rows").alias("n_rows"),
            total(F.when(~has_value, F.col("n_rows"))).alias("n_nulls"),
            F.count_if(has_value).alias("n_distinct"),
            _format_as_string(*map(F.min, _VALUE_COLUMN_TYPES)).alias("min_value"),
            _format_as_string(*map(F.max, _VALUE_COLUMN_TYPES)).alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
        .drop("column")
    )
    with limit_task_size(*tables.values()):
        return pin(profile_df)


def _cell(column_index: int, field: StructField) -> Column:
    target_col = _VALUE_COLUMN_BY_TYPE[field.dataType]
    value_cols = [
        (F.col(field.name) if name == target_col else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _VALUE_COLUMN_TYPES.items()
    ]
    return F.struct(F.lit(column_index).alias("column"), *value_cols)


def _format_as_string(
    number: Column, text: Column, date: Column, timestamp: Column
) -> Column:
    truncated_timestamp = F.substring_index(timestamp.cast("string"), ".", 1)
    return F.coalesce(
        number.cast("string"), text, date.cast("string"), truncated_timestamp
    )
