"""Stable SQL names for published tables.

Catalog updates are atomic only per object, but a fact table must never be read with dimensions from another
load. Each name is therefore a view over an external table with one partition per data folder, and all views
in a namespace filter on a shared list of published folders. Replacing that list switches them atomically.

A table partitioned by year is also exposed as ``<table>_by_year``, with an additional ``year`` column.
Filters on that column enable partition pruning.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StructField

from smelthouse.concurrency import map_jobs
from smelthouse.storage.snapshots import Snapshot, SnapshotStore, TableMetadata
from smelthouse.storage.splits import YEAR

_FOLDER_PROPERTY = "dwh_folder"
_PUBLISHED_PROPERTY = "dwh_published"


@dataclass(frozen=True)
class Namespace:
    """The catalog database that exposes one store. Its tables are external, so no statement here deletes data."""

    name: str
    store: SnapshotStore

    def show(self, snapshot: Snapshot, tables: Iterable[str]) -> None:
        """Expose ``tables`` as ``<namespace>.<table>`` views, skipping any that are missing from ``snapshot``."""
        spark = self.store.spark
        table_metadata = {
            table: snapshot.tables[table]
            for table in tables
            if table in snapshot.tables
        }
        folders = [
            folder
            for metadata in table_metadata.values()
            for folder in metadata.parts.values()
        ]
        self.claim()
        map_jobs(
            spark,
            lambda table: self._register_files(table, table_metadata[table]),
            table_metadata,
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(_PUBLISHED_PROPERTY)} AS "
            f"SELECT CAST(array({', '.join(map(_quote_literal, folders))}) AS ARRAY<STRING>) AS folders"
        )
        map_jobs(
            spark,
            lambda table: self._define_view(table, table_metadata[table]),
            table_metadata,
        )

    def drop(self, tables: Iterable[str]) -> None:
        """Drop the views and external tables for ``tables``. Other objects in the namespace are unaffected."""

        def drop_table(table: str) -> None:
            for view in (table, f"{table}_by_year"):
                self.store.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(view)}")
            self.store.spark.sql(f"DROP TABLE IF EXISTS {self._files(table)}")

        self.claim()
        map_jobs(self.store.spark, drop_table, tables)

    def claim(self) -> None:
        """Create the namespace, or verify that the existing one belongs to this store."""
        spark = self.store.spark
        owner_comment = f"Tables of {self.store.root.path}"
        if not spark.catalog.databaseExists(self.name):
            spark.sql(
                f"CREATE DATABASE {_quote_identifier(self.name)} COMMENT {_quote_literal(owner_comment)} "
                f"LOCATION {_quote_literal((self.store.root / '_catalog').path)}"
            )
        elif spark.catalog.getDatabase(self.name).description != owner_comment:
            raise ValueError(
                f"the namespace {self.name} belongs to something else; choose another prefix"
            )

    def qualified(self, table: str) -> str:
        """Return the quoted, namespace-qualified name of ``table``."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _files(self, table: str) -> str:
        return self.qualified(f"dwh_files_{table}")

    def _register_files(self, table: str, metadata: TableMetadata) -> None:
        spark, root = self.store.spark, self.store.root
        column_defs = [
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in metadata.schema
        ]
        table_location = root / "_catalog" / table
        table_location.make_folder()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._files(table)} ({', '.join(column_defs)}, {_FOLDER_PROPERTY} string) "
            f"USING parquet PARTITIONED BY ({_FOLDER_PROPERTY}) LOCATION {_quote_literal(table_location.path)}"
        )
        partition_clauses = [
            f"PARTITION ({_FOLDER_PROPERTY} = {_quote_literal(folder)}) LOCATION {_quote_literal((root / folder).path)}"
            for folder in metadata.parts.values()
        ]
        if partition_clauses:
            spark.sql(
                f"ALTER TABLE {self._files(table)} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )

    def _define_view(self, table: str, metadata: TableMetadata) -> None:
        column_defs = ", ".join(map(_view_column_ddl, metadata.schema))
        select_list = ", ".join(map(_quote_identifier, metadata.schema.names))
        views = {table: f"({column_defs}) AS SELECT {select_list}"}
        if any(f"/{YEAR}=" in folder for folder in metadata.parts.values()):
            year_expr = f"try_cast(substring_index({_FOLDER_PROPERTY}, '=', -1) AS int)"
            views[f"{table}_by_year"] = (
                f"({column_defs}, {YEAR}) AS SELECT {select_list}, {year_expr} AS {YEAR}"
            )
        for view, definition in views.items():
            self.store.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(view)} {definition} FROM {self._files(table)} "
                f"WHERE array_contains((SELECT folders FROM {self.qualified(_PUBLISHED_PROPERTY)}), {_FOLDER_PROPERTY})"
            )


def _view_column_ddl(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return (
        f"{_quote_identifier(field.name)} COMMENT {_quote_literal(comment)}"
        if comment
        else _quote_identifier(field.name)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
