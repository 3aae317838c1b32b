"""Warehouse layout: a root folder containing the bronze, silver and gold layers and the load log."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from smelthouse.jobs.load_log import LoadLog
from smelthouse.plans.gold import StoredStarSchema
from smelthouse.plans.layers import Layers
from smelthouse.schemas import BRONZE_SCHEMAS, FACT_SALES, GOLD_SCHEMAS, SILVER_SCHEMAS
from smelthouse.sources.tables import Tables
from smelthouse.storage.catalog import Namespace
from smelthouse.storage.locations import Location
from smelthouse.storage.scratch import new_scratch_folder
from smelthouse.storage.snapshots import Snapshot, SnapshotStore


class Layer(SnapshotStore):
    """A snapshot store that registers its declared tables in the SQL catalog on publish."""

    def __init__(
        self, root: Location, name: str, prefix: str, schemas: Mapping[str, StructType]
    ) -> None:
        super().__init__(root / name)
        self.name = name
        self.declared = schemas
        self.namespace = Namespace(prefix + name, self)

    def commit(self, snapshot: Snapshot) -> None:
        super().commit(snapshot)
        self.namespace.show(snapshot, self.declared)

    def tables(self) -> Tables:
        """Return the six bronze or silver source tables, all pinned to the current snapshot."""
        return Tables(self.current().read)

    def run_time(self) -> datetime:
        """Return the run time of the currently published snapshot."""
        return datetime.fromisoformat(self.current().properties["run_time"])


class Warehouse:
    """A warehouse rooted at ``location``, with one SQL namespace per layer, such as ``<prefix>bronze``."""

    def __init__(self, spark: SparkSession, location: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = Location(spark, location).absolute()
        self.bronze = Layer(self.root, "bronze", prefix, BRONZE_SCHEMAS)
        self.silver = Layer(self.root, "silver", prefix, SILVER_SCHEMAS)
        self.gold = Layer(self.root, "gold", prefix, GOLD_SCHEMAS)
        self.log = LoadLog(self.root / "log")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with ``tmp_...`` namespaces, whose files last until the application exits."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse").path,
            f"tmp_{uuid.uuid4().hex[:12]}_",
        )

    def setup(self, reset: bool = False) -> None:
        """Create the three layers, and create any missing bronze and silver tables as empty tables.

        This is idempotent. ``reset`` first drops every table in this warehouse's layers, but does not delete
        any files; see :meth:`SnapshotStore.superseded_folders`.
        """
        for layer, required_schemas in (
            (self.bronze, BRONZE_SCHEMAS),
            (self.silver, SILVER_SCHEMAS),
            (self.gold, {}),
        ):
            draft = layer.begin()
            if reset:
                layer.namespace.drop(layer.declared)
                draft.tables.clear()
                draft.properties.clear()
            missing_tables = [
                table for table in required_schemas if table not in draft.tables
            ]
            for table in missing_tables:
                draft.define(table, required_schemas[table])
            if reset or missing_tables:
                draft.publish()
            else:
                layer.namespace.show(draft, layer.declared)

    def register(self) -> None:
        """Register the published tables in the session catalog. Required if the catalog is not persistent."""
        for layer in (self.bronze, self.silver, self.gold):
            layer.namespace.show(layer.current(), layer.declared)

    def store(self, name: str) -> SnapshotStore:
        """Return an auxiliary store under the warehouse root, e.g. for data quality results or exports."""
        return SnapshotStore(self.root / name)

    def star(self, years: Iterable[int] | None = None) -> StoredStarSchema:
        """Return the published star schema, with its three tables pinned to the current snapshot.

        If ``years`` is given, the fact table is pruned to those order years and other partitions are not listed.
        """
        snapshot = self.gold.current()
        partitions = {} if years is None else {FACT_SALES: set(map(str, years))}
        return StoredStarSchema(
            {
                table: snapshot.read(table, partitions.get(table))
                for table in GOLD_SCHEMAS
            }
        )

    def layers(self) -> Layers:
        """Return all published layers, for use by checks, reports and models."""
        return Layers(
            self.bronze.tables(),
            self.silver.tables(),
            self.star(),
            self.silver.run_time(),
        )
