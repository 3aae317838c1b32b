"""Streaming jobs for raw order lines. They apply the same rules as the batch loads and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smelthouse.functions.money import total
from smelthouse.operators.checks import count_violations
from smelthouse.operators.joins import enrich, optimize_lookups
from smelthouse.operators.skew import deduplicate_locally
from smelthouse.plans.gold import (
    CUSTOMER_DIMENSION,
    FACT_COLUMNS,
    PRODUCT_DIMENSION,
    build_fact_from_lookups,
)
from smelthouse.plans.silver import clean_sales
from smelthouse.quality import rules
from smelthouse.schemas import (
    FACT_SALES,
    GOLD_SCHEMAS,
    LOAD_TIME_COLUMN,
    SALES,
    SILVER_SCHEMAS,
)
from smelthouse.sources.tables import Tables
from smelthouse.storage.snapshots import DraftSnapshot, SnapshotStore
from smelthouse.streaming.sinks import (
    FileSink,
    append_with_tiered_compaction,
    write_stream_to_store,
    maintain_running_sums,
)

DAILY_SALES = "daily_sales"
VIOLATION_COUNTS = "violation_counts"


def append_facts(
    raw_sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store: SnapshotStore,
) -> DataStreamWriter:
    """Clean order lines, look up their keys in the two published dimensions and append them to ``fact_sales``.

    Each micro-batch is joined as a static DataFrame, which is required to detect and salt hot keys. Both
    lookups are prepared once; for a small batch, they are filtered to the keys it references. A batch is scanned
    at most twice: once to count its keys and once for the join.
    """
    lookups = [
        PRODUCT_DIMENSION.lookup(products, FACT_COLUMNS).prepared(),
        CUSTOMER_DIMENSION.lookup(customers, FACT_COLUMNS).prepared(),
    ]

    def append_batch(draft: DraftSnapshot, batch_df: DataFrame) -> None:
        cleaned_df = clean_sales(batch_df)
        append_with_tiered_compaction(
            draft,
            FACT_SALES,
            build_fact_from_lookups(cleaned_df, optimize_lookups(cleaned_df, *lookups)),
        )

    return write_stream_to_store(
        raw_sales,
        store,
        lambda draft: draft.define(FACT_SALES, GOLD_SCHEMAS[FACT_SALES]),
        append_batch,
    )


def append_deduplicated_sales(raw_sales: DataFrame, sink: FileSink) -> DataStreamWriter:
    """Deduplicate raw order lines across the stream's entire history, then clean and append them.

    The state is unbounded and would exhaust the heap, so start the job with ``ROCKSDB_STATE_SETTINGS``.
    Sessions from ``build_session`` already have those settings.
    """
    return sink.writer(clean_sales(deduplicate_locally(raw_sales).dropDuplicates()))


def read_deduplicated_sales(sink: FileSink) -> DataFrame:
    return sink.read(
        StructType(
            [field for field in SILVER_SCHEMAS[SALES] if field.name != LOAD_TIME_COLUMN]
        )
    )


def maintain_daily_totals(
    raw_sales: DataFrame, store: SnapshotStore
) -> DataStreamWriter:
    """Maintain line count, quantity and revenue per order date in ``daily_sales``, including late-arriving rows."""

    def aggregate_by_date(df: DataFrame) -> DataFrame:
        return (
            clean_sales(df)
            .groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(
                F.count("*").alias("n_lines"),
                total("sls_quantity").alias("quantity"),
                total("sls_sales").alias("sales_amount"),
            )
        )

    return maintain_running_sums(
        raw_sales, store, DAILY_SALES, "order_date", aggregate_by_date
    )


def monitor_quality(
    raw_sales: DataFrame, silver: Tables, store: SnapshotStore
) -> DataStreamWriter:
    """Maintain violation counts for each sales check, using the customers and products known at startup."""
    parent_lookups = [
        lookup.prepared() for lookup in rules.build_sales_parent_lookups(silver)
    ]
    violation_conditions = (
        rules.order_line_violation_conditions() | rules.orphan_conditions()
    )

    def count_batch_violations(batch_df: DataFrame) -> DataFrame:
        enriched_df = enrich(
            batch_df, *[lookup.narrowed(batch_df) for lookup in parent_lookups]
        )
        return count_violations(enriched_df, violation_conditions).withColumnRenamed(
            "n_rows", "n_lines"
        )

    return maintain_running_sums(
        raw_sales, store, VIOLATION_COUNTS, "check_name", count_batch_violations
    )


def read_violation_rates(store: SnapshotStore) -> DataFrame:
    return store.read(VIOLATION_COUNTS).withColumn(
        "violation_rate", F.try_divide("n_violations", "n_lines")
    )
