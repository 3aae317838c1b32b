"""Load attempts with per-table logging, atomic publishing of each layer, and resume support."""

from __future__ import annotations

import hashlib
import itertools
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import wait
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.concurrency import started_jobs
from smelthouse.frames import observe_metrics
from smelthouse.jobs.load_log import FAILED, LOADED, RESUMED, SKIPPED, STOPPED, Entry
from smelthouse.jobs.warehouse import Layer, Warehouse
from smelthouse.storage.locations import Location
from smelthouse.storage.snapshots import UNPARTITIONED, DraftSnapshot
from smelthouse.storage.splits import TABLE_CODEC

logger = logging.getLogger(__name__)

StopCondition = Callable[[str, str], bool]


class LoadFailed(RuntimeError):
    """Raised when a table fails to load. The failure is logged and the layer is left unchanged."""

    def __init__(self, message: str, code: str, sql_state: str | None = None) -> None:
        super().__init__(message)
        self.code = code
        self.sql_state = sql_state

    @classmethod
    def describing(cls, error: Exception) -> LoadFailed:
        """Wrap an exception, preserving its message and, if available, its Spark error condition and SQLSTATE."""
        if isinstance(error, cls):
            return error
        if isinstance(error, PySparkException):
            return cls(
                str(error),
                error.getCondition() or type(error).__name__,
                error.getSqlState(),
            )
        return cls(str(error), type(error).__name__)


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop between tables. Restarting it resumes from that point."""


@dataclass(frozen=True)
class TableLoad:
    """The load task for a single table.

    Attributes:
        table: The table name within its layer.
        inputs: A :func:`fingerprint` of all inputs that determine the table's rows, or None if unknown.
        write: Writes the rows to a new folder and returns counts for the load log. It can read tables
            from earlier stages through the draft snapshot.
    """

    table: str
    inputs: str | None
    write: Callable[[DraftSnapshot, Location], Mapping[str, int]]

    @classmethod
    def of(cls, table: str, build_df: Callable[[], DataFrame]) -> TableLoad:
        """Create a plain DataFrame load. It has no input fingerprint, so its output is never reused on resume."""
        return cls(table, None, lambda _, folder: write_with_counts(build_df(), folder))

    def attach(self, draft: DraftSnapshot, folder: Location) -> None:
        """Attach the folder produced by ``write`` to the truncated table."""
        draft.attach(self.table, {UNPARTITIONED: folder})


def fingerprint(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def write_with_counts(
    df: DataFrame, folder: Location, **metrics: Column
) -> Mapping[str, int]:
    """Write ``df`` as Parquet, collecting ``rows_written`` and any extra ``metrics`` in the same pass."""
    observed_df, observation = observe_metrics(df, rows_written=F.count("*"), **metrics)
    observed_df.write.option("compression", TABLE_CODEC).parquet(folder.path)
    return observation.get


class Run:
    """A load attempt in progress; see :func:`start_run`."""

    def __init__(
        self, warehouse: Warehouse, run_time: datetime, stop_after: StopCondition | None
    ) -> None:
        self.warehouse = warehouse
        self.run_time = run_time
        self.attempt = warehouse.log.last_attempt() + 1
        self._stop_after = stop_after
        self._steps = itertools.count(1)
        self._resumable = _resumable_tables(warehouse.log.entries(self.attempt - 1))

    def load_layer(self, layer: Layer, *stages: Sequence[TableLoad]) -> None:
        """Load a layer's tables and publish them atomically.

        Tables within a stage are independent and written concurrently, but their results are processed in
        order: the first failure aborts the load, and all later tables are cancelled and logged as skipped.
        A run with a stop condition loads tables sequentially.
        """
        pending = {
            load.table: {
                "layer": layer.name,
                "table_name": load.table,
                "load_order": order,
            }
            for order, load in enumerate(itertools.chain(*stages), 1)
        }
        if self._stop_after:
            stages = tuple([load] for load in itertools.chain(*stages))
        with self.logged(layer=layer.name):
            layer.namespace.claim()
            draft = layer.begin()
            try:
                for stage in stages:
                    self._load_stage(layer, draft, stage, pending)
            except LoadFailed:
                for entry in pending.values():
                    self._record(entry | {"status": SKIPPED})
                raise
            draft.publish(run_time=self.run_time.isoformat())

    @contextmanager
    def logged(self, **fields: str) -> Iterator[None]:
        """Log the duration and status of the enclosed block."""
        entry: Entry = dict(fields)
        try:
            with _timed(entry):
                yield
        finally:
            self._record(entry)

    def _load_stage(
        self,
        layer: Layer,
        draft: DraftSnapshot,
        stage: Sequence[TableLoad],
        pending: dict[str, Entry],
    ) -> None:
        """Load independent tables concurrently, removing each from ``pending`` as its status is logged."""
        entries = {load.table: dict(pending[load.table]) for load in stage}
        with started_jobs(
            layer.spark,
            lambda load: self._write(load, draft, entries[load.table]),
            stage,
        ) as futures:
            for load, future in zip(stage, futures, strict=True):
                wait([future])
                self._record(pending.pop(load.table) | entries[load.table])
                folder = future.result()
                draft.define(load.table, layer.declared[load.table])
                load.attach(draft, folder)
                if self._stop_after and self._stop_after(layer.name, load.table):
                    raise RunStopped(f"stopped after {layer.name}.{load.table}")

    def _write(self, load: TableLoad, draft: DraftSnapshot, entry: Entry) -> Location:
        """Write a table or reuse the previous attempt's output, recording the outcome in ``entry``."""
        with _timed(entry), _wrap_load_errors():
            previous_entry = self._resumable.get(
                (entry["layer"], load.table, load.inputs)
            )
            if (
                previous_entry
                and (folder := draft.store.root / previous_entry["folder"]).exists()
            ):
                entry.update(
                    previous_entry, status=RESUMED, load_order=entry["load_order"]
                )
            else:
                folder = draft.store.new_folder(load.table)
                entry.update(
                    load.write(draft, folder),
                    inputs=load.inputs,
                    folder=draft.store.relative(folder),
                )
        return folder

    def _record(self, entry: Entry) -> None:
        run_metadata = {
            "attempt": self.attempt,
            "step": next(self._steps),
            "run_time": self.run_time.isoformat(),
        }
        self.warehouse.log.record(entry | run_metadata)
        scope = (
            ".".join(entry[key] for key in ("layer", "table_name") if key in entry)
            or "run"
        )
        logger.info(
            "attempt %d: %s %s, %.1f s",
            self.attempt,
            scope,
            entry["status"],
            entry.get("seconds", 0),
        )


@contextmanager
def start_run(
    warehouse: Warehouse, run_time: datetime, stop_after: StopCondition | None = None
) -> Iterator[Run]:
    """Start a new attempt covering the layer loads in the ``with`` block.

    If the previous attempt did not finish, the tables it wrote are reused rather than rewritten, provided
    their inputs are unchanged. ``stop_after(layer, table)`` is called after each table, so a run can stop
    gracefully at the end of its batch window.
    """
    run = Run(warehouse, run_time, stop_after)
    with run.logged():
        yield run


def next_run_time(warehouse: Warehouse) -> datetime:
    """Return a resumable attempt's run time, so its cleaned tables stay reusable, or else the current time."""
    resumable = _resumable_tables(warehouse.log.entries(warehouse.log.last_attempt()))
    run_times = [
        entry["run_time"]
        for (layer, _, _), entry in resumable.items()
        if layer != warehouse.bronze.name
    ]
    return (
        datetime.fromisoformat(run_times[0])
        if run_times
        else datetime.now().replace(microsecond=0)
    )


@contextmanager
def _wrap_load_errors() -> Iterator[None]:
    try:
        yield
    except LoadFailed:
        raise
    except Exception as error:
        raise LoadFailed.describing(error) from error


@contextmanager
def _timed(entry: Entry) -> Iterator[None]:
    """Record the timing and status of the enclosed block in ``entry``."""
    started_at = _now()
    entry["status"] = LOADED
    try:
        yield
    except (RunStopped, KeyboardInterrupt, SystemExit):
        entry["status"] = STOPPED
        raise
    except Exception as error:
        cause = LoadFailed.describing(error)
        entry.update(
            status=FAILED,
            error_message=str(cause),
            error_code=cause.code,
            sql_state=cause.sql_state,
        )
        raise
    finally:
        ended_at = _now()
        seconds = (ended_at - started_at).total_seconds()
        entry.update(
            started_at=started_at.isoformat(),
            ended_at=ended_at.isoformat(),
            seconds=seconds,
        )


def _resumable_tables(
    entries: Sequence[Entry],
) -> dict[tuple[str, str, str | None], Entry]:
    run_finished = any(
        "layer" not in entry and entry["status"] == LOADED for entry in entries
    )
    written = [
        entry
        for entry in entries
        if entry.get("inputs") and entry["status"] in (LOADED, RESUMED)
    ]
    return (
        {}
        if run_finished
        else {
            (entry["layer"], entry["table_name"], entry["inputs"]): entry
            for entry in written
        }
    )


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
