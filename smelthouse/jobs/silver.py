"""Load jobs for the silver (cleaned) layer."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.jobs.runs import Run, TableLoad, fingerprint, write_with_counts
from smelthouse.plans.silver import build_silver_layer, clean_sales, with_load_time
from smelthouse.schemas import FEEDS, SALES, SILVER_SCHEMAS
from smelthouse.sources.tables import Tables
from smelthouse.storage.locations import Location
from smelthouse.storage.snapshots import DraftSnapshot, SnapshotStore


def load_silver(
    run: Run, bronze: Tables | None = None, strict_dates: bool = False
) -> None:
    """Overwrite all six silver tables, using the run time as each row's load timestamp.

    Reads from the warehouse's bronze layer unless ``bronze`` provides other source tables. Data quality
    issues do not block the load, except for an invalid sales date when ``strict_dates`` is set.
    """
    fingerprints = dict.fromkeys(FEEDS)
    if bronze is None:
        snapshot = run.warehouse.bronze.current()
        bronze = Tables(snapshot.read)
        fingerprints = {
            feed: fingerprint(snapshot.tables.get(feed), run.run_time, strict_dates)
            for feed in FEEDS
        }
    silver = build_silver_layer(bronze, run.run_time, strict_dates)

    def write_feed(feed: str, _: DraftSnapshot, folder: Location) -> Mapping[str, int]:
        null_cells = reduce(
            operator.add,
            (F.count_if(F.isnull(name)) for name in SILVER_SCHEMAS[feed].names),
        )
        return {
            **write_with_counts(silver[feed], folder, null_cells=null_cells),
            "rows_read": bronze[feed].count(),
        }

    run.load_layer(
        run.warehouse.silver,
        [
            TableLoad(feed, fingerprints[feed], partial(write_feed, feed))
            for feed in FEEDS
        ],
    )


def append_sales(
    silver: SnapshotStore,
    raw_sales_df: DataFrame,
    load_time: datetime,
    delivery_id: str,
) -> None:
    """Clean a batch of order lines and append it to the silver sales table with its own load time.

    Rows are not deduplicated and existing rows are not rewritten. The exception is a repeated ``delivery_id``,
    which replaces that delivery's rows, so the append is idempotent and safe to retry.
    """
    draft = silver.begin()
    draft.ensure(SALES, SILVER_SCHEMAS[SALES])
    draft.append(
        SALES,
        with_load_time(clean_sales(raw_sales_df), load_time),
        f"delivery:{delivery_id}",
    )
    draft.publish()
