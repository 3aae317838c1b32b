"""The star schema denormalised into one table, for reporting tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.plans.layers import Layers
from smelthouse.storage.snapshots import SnapshotStore
from smelthouse.storage.splits import partition_by_year

SALES_MART = "sales_mart"
_ARCHIVE = "sales_mart_archive"

_FACT_COLUMNS = ("order_number", "order_date", "sales_amount", "quantity", "price")
_PRODUCT_COLUMNS = (
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
)
_CUSTOMER_COLUMNS = ("customer_number", "country", "gender", "marital_status")


def denormalise_sales(layers: Layers) -> DataFrame:
    """Return every fact row with its order year and main product and customer attributes."""
    return layers.star.sales(
        *_FACT_COLUMNS, *_PRODUCT_COLUMNS, *_CUSTOMER_COLUMNS
    ).select(F.year("order_date").alias("order_year"), "*")


def export(layers: Layers, store: SnapshotStore) -> dict[str, str]:
    """Replace the export at ``<store>/sales_mart`` and return the partition path for each order year.

    Each partition is a standalone Parquet table that includes the year column. Undated rows get their own. The
    new export is moved into place only once fully written, and the previous one is moved to the store's archive.
    """
    mart_df = denormalise_sales(layers)
    partitioning = partition_by_year("order_date")
    draft = store.begin()
    staging_dir = store.new_folder(_ARCHIVE)
    target_dir = store.root / SALES_MART
    partitioning.write(mart_df, staging_dir)
    if target_dir.exists():
        target_dir.move_to(store.new_folder(_ARCHIVE))
    staging_dir.move_to(target_dir)
    draft.define(SALES_MART, mart_df.schema)
    draft.attach(SALES_MART, target_dir.partitions(partitioning.label))
    return {
        year: folder.path
        for year, folder in draft.publish().folders(SALES_MART).items()
    }
