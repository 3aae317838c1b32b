"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old data before the new data exists. Here every write goes to a new
folder, and a small versioned manifest lists the folders of each table. Creating the next manifest is the only
step visible to readers, so a job can safely fail or be killed at any other point. Nothing is deleted.

A table consists of named partitions, one folder each, so that a merge can replace only the affected ones.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smelthouse.frames import empty_table
from smelthouse.storage.locations import Location
from smelthouse.storage.scratch import new_scratch_folder
from smelthouse.storage.splits import PartitionSpec

UNPARTITIONED = "whole"


class TableNotPublishedError(LookupError):
    """Raised when the requested table is not in the snapshot."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema and the folder of each partition, relative to the store root."""

    schema: StructType
    parts: Mapping[str, str]


class SnapshotStore:
    """A folder of tables that share one snapshot history. Supports a single writer at a time."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self.spark = root.spark
        self._manifests = root / "_manifests"
        self._version_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> SnapshotStore:
        """Create an empty store that is deleted when the application exits."""
        return cls(new_scratch_folder(spark, "store"))

    def current(self) -> Snapshot:
        """Return the latest published snapshot. Tables read from one snapshot are mutually consistent."""
        version = self._newest_version()
        if not version:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._manifest(version).read_text())
        tables = {
            name: TableMetadata(StructType.fromJson(table["schema"]), table["parts"])
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self, manifest["version"], tables, manifest["properties"])

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    def begin(self) -> DraftSnapshot:
        """Start a draft of the next snapshot, based on the current one."""
        base = self.current()
        return DraftSnapshot(self, base.version + 1, base.tables, base.properties)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_spec: PartitionSpec | None = None,
        **properties: Any,
    ) -> Snapshot:
        """Overwrite one table and publish the new snapshot."""
        draft = self.begin()
        draft.replace(table, df, partition_spec)
        return draft.publish(**properties)

    def new_folder(self, table: str) -> Location:
        """Return a unique data folder for ``table``, hidden from readers until a published snapshot references it."""
        return (self.root / table).fresh("load")

    def relative(self, folder: Location) -> str:
        """Return ``folder`` relative to the store root. Manifests use relative paths so the store can be moved."""
        return folder.path.removeprefix((self.root / "").path)

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current snapshot does not reference, for use by a retention policy."""
        partition_paths = [
            folder
            for table in self.current().tables.values()
            for folder in table.parts.values()
        ]
        referenced_loads = {tuple(folder.split("/")[:2]) for folder in partition_paths}
        return [
            (self.root / table / load).path
            for table in self.root.names("[a-z]*")
            for load in (self.root / table).names("load-*")
            if (table, load) not in referenced_loads
        ]

    def commit(self, snapshot: Snapshot) -> None:
        """Create the manifest that makes ``snapshot`` the current one."""
        tables = {
            name: {"schema": table.schema.jsonValue(), "parts": table.parts}
            for name, table in snapshot.tables.items()
        }
        manifest = {
            "version": snapshot.version,
            "tables": tables,
            "properties": snapshot.properties,
        }
        self._manifest(snapshot.version).create_text(json.dumps(manifest))

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:010d}.json"

    def _newest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so after one listing it is enough to probe forward."""
        version = self._version_seen or int(
            (self._manifests.last_name("*.json") or "0").removesuffix(".json")
        )
        while self._manifest(version + 1).exists():
            version += 1
        self._version_seen = version
        return version


@dataclass
class Snapshot:
    """One version of all tables in a store."""

    store: SnapshotStore
    version: int
    tables: dict[str, TableMetadata]
    properties: dict[str, Any]

    def folders(self, table: str) -> dict[str, Location]:
        """Return the folders of ``table``, keyed by partition name."""
        if table not in self.tables:
            raise TableNotPublishedError(
                f"no table {table} has been published in {self.store.root.path}"
            )
        return {
            partition: self.store.root / folder
            for partition, folder in self.tables[table].parts.items()
        }

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``. Missing partitions are ignored."""
        paths = [
            folder.path
            for partition, folder in self.folders(table).items()
            if partitions is None or partition in partitions
        ]
        spark = self.store.spark
        schema = self.tables[table].schema
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )


class DraftSnapshot(Snapshot):
    """An uncommitted snapshot. Its changes are visible only to its own reads until :meth:`publish`."""

    def define(self, table: str, schema: StructType) -> None:
        """Create or replace ``table`` as an empty table."""
        self.tables[table] = TableMetadata(schema, {})

    def ensure(self, table: str, schema: StructType) -> None:
        """Create ``table`` if it does not exist."""
        self.tables.setdefault(table, TableMetadata(schema, {}))

    def attach(
        self,
        table: str,
        folders: Mapping[str, Location],
        dropping: Collection[str] = (),
    ) -> None:
        """Drop the partitions in ``dropping`` and register ``folders``, replacing partitions of the same name."""
        metadata = self.tables[table]
        retained = {
            partition: folder
            for partition, folder in metadata.parts.items()
            if partition not in dropping
        }
        added = {
            partition: self.store.relative(folder)
            for partition, folder in folders.items()
        }
        self.tables[table] = TableMetadata(metadata.schema, retained | added)

    def replace(
        self, table: str, df: DataFrame, partition_spec: PartitionSpec | None = None
    ) -> None:
        """Overwrite ``table`` with ``df``."""
        self.define(table, df.schema)
        if partition_spec is None:
            self.append(table, df, UNPARTITIONED)
        else:
            self.replace_parts(table, df, partition_spec, ())

    def append(self, table: str, df: DataFrame, partition: str) -> None:
        """Append ``df`` as one partition, matching columns by name. Reusing a partition name overwrites it."""
        folder = self.store.new_folder(table)
        self._conformed(table, df).write.parquet(folder.path)
        self.attach(table, {partition: folder})

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_spec: PartitionSpec,
        partitions: Collection[str],
    ) -> set[str]:
        """Replace ``partitions`` with ``df`` and return the partitions written. All others are unchanged."""
        written_partitions = partition_spec.write(
            self._conformed(table, df), self.store.new_folder(table)
        )
        self.attach(table, written_partitions, dropping=partitions)
        return set(written_partitions)

    def publish(self, **properties: Any) -> Snapshot:
        """Commit all changes atomically. Raises ``FileExistsError`` if a concurrent writer published first."""
        snapshot = Snapshot(
            self.store, self.version, dict(self.tables), self.properties | properties
        )
        self.store.commit(snapshot)
        return snapshot

    def _conformed(self, table: str, df: DataFrame) -> DataFrame:
        schema = self.tables[table].schema
        if {field.name: field.dataType.simpleString() for field in schema} != dict(
            df.dtypes
        ):
            raise ValueError(
                f"{table} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df.select(*schema.names)
