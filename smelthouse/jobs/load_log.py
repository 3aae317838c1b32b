"""The load log, which records the status, duration and errors of every table load in every attempt."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame

from smelthouse.frames import empty_table
from smelthouse.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, table_schema
from smelthouse.storage.locations import Location

LOADED = "loaded"
RESUMED = "resumed"
FAILED = "failed"
SKIPPED = "skipped"
STOPPED = "stopped"

# A null table_name marks a layer-level entry; a null layer marks an attempt-level entry.
LOG_SCHEMA = table_schema(
    attempt=INT,
    step=INT,
    run_time=TIMESTAMP,
    layer=TEXT,
    table_name=TEXT,
    load_order=INT,
    status=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    seconds=DOUBLE,
    n_files=BIGINT,
    rows_read=BIGINT,
    rows_written=BIGINT,
    rows_rejected=BIGINT,
    null_cells=BIGINT,
    error_message=TEXT,
    error_code=TEXT,
    sql_state=TEXT,
    inputs=TEXT,
    folder=TEXT,
)

Entry = dict[str, Any]


class LoadLog:
    """A log that writes each entry immediately to its own small JSON file, so entries survive a killed job."""

    def __init__(self, root: Location) -> None:
        self._root = root

    def last_attempt(self) -> int:
        """Return the latest attempt number, or 0 if there are no attempts."""
        return int(self._root.last_name("[0-9]*") or 0)

    def record(self, entry: Entry) -> None:
        (self._folder(entry["attempt"]) / f"{entry['step']:04d}.json").create_text(
            json.dumps(entry)
        )

    def entries(self, attempt: int) -> list[Entry]:
        """Return one attempt's entries in step order. They are few enough to read on the driver."""
        folder = self._folder(attempt)
        return [
            json.loads((folder / name).read_text()) for name in folder.names("*.json")
        ]

    def read(self) -> DataFrame:
        """Return the entries of all attempts. Wall-clock timestamps are in UTC."""
        spark = self._root.spark
        if not self._root.exists():
            return empty_table(spark, LOG_SCHEMA)
        return spark.read.json(self._root.path, LOG_SCHEMA, recursiveFileLookup=True)

    def _folder(self, attempt: int) -> Location:
        return self._root / f"{attempt:08d}"
