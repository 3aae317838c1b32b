"""Upserts of new, late-arriving and corrected orders into the cleaned sales table, partitioned by order month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from smelthouse.functions.text import match_key
from smelthouse.incremental.merge import replace_by_key
from smelthouse.plans.silver import clean_sales
from smelthouse.storage.snapshots import SnapshotStore
from smelthouse.storage.splits import partition_by_month

SALES_TABLE = "sales"


def store_sales(store: SnapshotStore, raw_lines: DataFrame) -> None:
    """Initialise the sales table from raw order lines."""
    store.replace(
        SALES_TABLE, clean_sales(raw_lines), partition_by_month("sls_order_dt")
    )


def upsert_orders(store: SnapshotStore, raw_lines: DataFrame, delivery_id: str) -> None:
    """Upsert each incoming order, replacing its existing lines across all month partitions.

    Lines have no id, so the merge key is the order number: any line omitted from a corrected order is deleted.
    """
    draft = store.begin()
    order_key = match_key("sls_ord_num")
    replace_by_key(
        draft,
        SALES_TABLE,
        partition_by_month("sls_order_dt"),
        order_key,
        clean_sales(raw_lines),
        delivery_id,
    )
    draft.publish()
