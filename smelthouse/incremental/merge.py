"""Delete-and-insert merge: incoming rows replace all existing rows with the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.operators.joins import Lookup, enrich, inner_join_lookup
from smelthouse.operators.sieves import split_by_bloom_filter
from smelthouse.storage.sizes import fits_broadcast
from smelthouse.storage.snapshots import DraftSnapshot
from smelthouse.storage.splits import PartitionSpec


def quarantine_table_name(table: str) -> str:
    """Return the quarantine table name for null-key rows, which cannot be merged into ``table``."""
    return f"{table}_set_aside"


def replace_by_key(
    draft: DraftSnapshot,
    table: str,
    spec: PartitionSpec,
    key: Column,
    incoming: DataFrame,
    delivery_id: str,
) -> set[str]:
    """Replace the existing rows of every incoming key with its incoming rows, and return the rewritten partitions.

    A key's existing rows may be in any partition, so the key column of the whole table is scanned. Only partitions
    that lose or gain rows are rewritten.
    """
    keyed = incoming.filter(key.isNotNull())
    incoming_keys = Lookup.presence(keyed, key, key, "_delivered")
    superseded = inner_join_lookup(draft.read(table), incoming_keys).drop("_delivered")
    affected_partitions = spec.parts_of(keyed.unionByName(superseded))
    draft.replace_parts(
        table,
        merge_by_key(draft.read(table, affected_partitions), incoming, key),
        spec,
        affected_partitions,
    )
    quarantine_rows(draft, table, incoming.filter(key.isNull()), delivery_id)
    return affected_partitions


def merge_by_key(existing: DataFrame, incoming: DataFrame, key: Column) -> DataFrame:
    """Return the incoming rows with a non-null key, plus the existing rows that match no incoming key.

    If there are too many incoming keys to broadcast, a Bloom filter limits the shuffle to existing rows that may match.
    """
    incoming_keys = Lookup.presence(incoming, key, key, "_delivered")
    resolved = incoming.filter(key.isNotNull())
    if not fits_broadcast(incoming_keys.entries):
        existing, unmatched = split_by_bloom_filter(existing, incoming, key)
        resolved = unmatched.unionByName(resolved)
    return (
        enrich(existing, incoming_keys)
        .filter(F.isnull("_delivered"))
        .drop("_delivered")
        .unionByName(resolved)
    )


def quarantine_rows(
    draft: DraftSnapshot, table: str, null_key_rows: DataFrame, delivery_id: str
) -> None:
    draft.ensure(quarantine_table_name(table), null_key_rows.schema)
    draft.append(quarantine_table_name(table), null_key_rows, delivery_id)
