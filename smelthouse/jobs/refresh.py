"""The full refresh: from a folder of CSV feeds to a published star schema."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from smelthouse.jobs.bronze import MAX_REJECTS_PER_FILE, load_bronze
from smelthouse.jobs.gold import publish_gold
from smelthouse.jobs.runs import StopCondition, start_run
from smelthouse.jobs.silver import load_silver
from smelthouse.jobs.warehouse import Warehouse
from smelthouse.sources.deliveries import Delivery
from smelthouse.storage.locations import Location
from smelthouse.storage.scratch import freeing_pins

LAYERS = ("bronze", "silver", "gold")


def refresh(
    source: str,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    layers: Collection[str] = LAYERS,
    max_rejects: int | None = MAX_REJECTS_PER_FILE,
    strict_dates: bool = False,
    stop_after: StopCondition | None = None,
) -> None:
    """Rebuild bronze, silver and gold, or only the selected ``layers``, from the delivery in the ``source`` folder.

    Each layer runs only if the previous one succeeded, and is published atomically. Call this again to resume
    after a failure, stop or crash: completed tables whose inputs have not changed are not recomputed.
    The duration and status of every table and layer are recorded in the load log.

    Raises:
        LoadFailed: A table could not be loaded. Readers still see the previous star schema.
        RunStopped: ``stop_after(layer, table)`` returned true.
    """
    with start_run(warehouse, run_time, stop_after) as run, freeing_pins():
        if "bronze" in layers:
            load_bronze(
                run,
                Delivery(Location(warehouse.spark, source)),
                max_rejects=max_rejects,
            )
        if "silver" in layers:
            load_silver(run, strict_dates=strict_dates)
        if "gold" in layers:
            publish_gold(run)
