"""Key integrity and join fan-out audits for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import explode_entries, count_by, union_with_label
from smelthouse.functions.money import total
from smelthouse.operators.checks import count_keys_by_source
from smelthouse.operators.joins import Lookup, enrich
from smelthouse.plans.gold import (
    CUSTOMER_DIMENSION,
    DIMENSIONS,
    PRODUCT_DIMENSION,
    Dimension,
)
from smelthouse.plans.layers import Layers
from smelthouse.storage.sizes import materialize_unless_small


def integrity(layers: Layers) -> DataFrame:
    """Check that each dimension's surrogate keys run 1..N and that the fact table references only existing keys.

    Fact rows with a null key and dimension rows without sales are counted, but do not fail the check.
    """
    fact_df = layers.star.sales(*[dimension.key for dimension in DIMENSIONS])

    def check_dimension(dimension: Dimension) -> DataFrame:
        key = F.col("key")
        n_rows = F.col("n_rows")
        n_facts = F.col("n_facts")
        dim_df = layers.star.dimension(dimension, dimension.key)
        counts_df = count_keys_by_source(
            {
                "n_rows": (dim_df, F.col(dimension.key)),
                "n_facts": (fact_df, F.col(dimension.key)),
            }
        )
        valid_key = F.when((key > 0) & (n_rows > 0), key)
        return counts_df.agg(
            total(n_rows).alias("n_rows"),
            (total(n_rows) - F.count(valid_key)).alias("bad_keys"),
            (F.coalesce(F.max(valid_key), F.lit(0)) - F.count(valid_key)).alias(
                "skipped_keys"
            ),
            total(F.when(key.isNotNull() & (n_rows == 0), n_facts)).alias(
                "dangling_facts"
            ),
            total(F.when(key.isNull(), n_facts)).alias("unkeyed_facts"),
            total(F.when(n_facts == 0, n_rows)).alias("unused_rows"),
        )

    results_df = union_with_label(
        "table_name",
        {dimension.table: check_dimension(dimension) for dimension in DIMENSIONS},
    )
    return results_df.withColumn(
        "passed", F.greatest("bad_keys", "skipped_keys", "dangling_facts") == 0
    )


def double_counted_sales(layers: Layers) -> DataFrame:
    """Return duplicate natural keys in the dimensions, with the extra fact rows and revenue each one causes.

    Use this to prioritize findings from the fan-out checks. Product fan-out is applied to the silver lines first and
    customer fan-out to that result, so the totals equal gold minus silver.
    """

    def build_duplicate_lookup(dimension: Dimension) -> Lookup:
        dim_df = layers.star.dimension(dimension, dimension.natural_key)
        duplicates_df = count_by(
            dim_df, dimension.comparable(dimension.natural_key).alias("key")
        ).filter("n_rows > 1")
        columns = [F.col("n_rows").alias(dimension.table)]
        return Lookup(
            materialize_unless_small(duplicates_df),
            dimension.comparable(dimension.line_key),
            F.col("key"),
            columns,
            unique=True,
        )

    def compute_contribution(
        dimension: Dimension, upstream_fanout: Column
    ) -> dict[str, Column]:
        key = dimension.comparable(dimension.line_key)
        n_rows = F.col(dimension.table)
        return {
            "key_value": key.cast("string"),
            "n_rows": n_rows,
            "extra": (n_rows - 1) * upstream_fanout,
        }

    contributions = {
        CUSTOMER_DIMENSION.table: compute_contribution(
            CUSTOMER_DIMENSION, F.coalesce(PRODUCT_DIMENSION.table, F.lit(1))
        ),
        PRODUCT_DIMENSION.table: compute_contribution(PRODUCT_DIMENSION, F.lit(1)),
    }
    return (
        enrich(layers.silver.sales, *map(build_duplicate_lookup, DIMENSIONS))
        .select("sls_sales", explode_entries("table_name", contributions))
        .dropna(subset="n_rows")
        .groupBy("table_name", "key_value", "n_rows")
        .agg(
            total("extra").alias("extra_lines"),
            total(F.col("extra") * F.col("sls_sales")).alias("extra_amount"),
        )
    )
