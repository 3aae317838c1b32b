"""Publish the gold star schema and build its data catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import explode_entries, observe_metrics, union_all
from smelthouse.jobs.runs import Run, TableLoad, fingerprint, write_with_counts
from smelthouse.jobs.warehouse import Layer
from smelthouse.plans.gold import DIMENSIONS, Dimension, build_fact
from smelthouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from smelthouse.sources.tables import Tables
from smelthouse.storage.locations import Location
from smelthouse.storage.snapshots import DraftSnapshot
from smelthouse.storage.splits import partition_by_year


class FactLoad(TableLoad):
    """The fact table load, partitioned by order year so that date filters can skip whole files."""

    def attach(self, draft: DraftSnapshot, folder: Location) -> None:
        draft.attach(
            self.table, folder.partitions(partition_by_year("order_date").label)
        )


def publish_gold(run: Run) -> None:
    """Write both dimensions and the fact table from one silver snapshot, and publish them atomically.

    They are materialised as tables because views over silver would sort and number both dimensions on every
    query, and the row numbering would block predicate pushdown.
    """
    snapshot = run.warehouse.silver.current()
    silver = Tables(snapshot.read)
    input_fingerprint = fingerprint(snapshot.tables)

    def write_dimension(
        dimension: Dimension, _: DraftSnapshot, folder: Location
    ) -> Mapping[str, int]:
        return write_with_counts(dimension.build(silver), folder)

    def write_fact(gold: DraftSnapshot, folder: Location) -> Mapping[str, int]:
        fact = build_fact(
            silver.sales, gold.read(DIM_CUSTOMERS), gold.read(DIM_PRODUCTS)
        )
        fact, metrics = observe_metrics(fact, rows_written=F.count("*"))
        partition_by_year("order_date").write(fact, folder)
        return metrics.get

    loads = [
        TableLoad(
            dimension.table, input_fingerprint, partial(write_dimension, dimension)
        )
        for dimension in DIMENSIONS
    ]
    run.load_layer(
        run.warehouse.gold, loads, [FactLoad(FACT_SALES, input_fingerprint, write_fact)]
    )


def data_catalog(layer: Layer) -> DataFrame:
    """Return the position, data type, comment and null count of every column in a layer's SQL tables."""

    def describe_table(table: str) -> DataFrame:
        df = layer.spark.table(layer.namespace.qualified(table))
        counts = df.agg(
            F.count("*").alias("n_rows"),
            *[F.count(name).alias(name) for name in df.columns],
        )
        columns = {
            field.name: {
                "ordinal": F.lit(ordinal),
                "data_type": F.lit(field.dataType.simpleString()),
                "description": F.lit(field.metadata.get("comment", "")),
                "n_rows": F.col("n_rows"),
                "n_nulls": F.col("n_rows") - F.col(field.name),
            }
            for ordinal, field in enumerate(df.schema, 1)
        }
        return counts.select(
            F.lit(table).alias("table_name"), explode_entries("column_name", columns)
        )

    return union_all(map(describe_table, layer.declared))
