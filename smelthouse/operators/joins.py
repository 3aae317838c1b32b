"""Equi-joins that handle key skew on either side.

A lookup table within the session's broadcast threshold is joined directly: Spark broadcasts it and the large
side is not shuffled. Above that threshold both sides are shuffled. Rows with a hot key are then salted, and the
matching rows on the other side are replicated once per salt. Adaptive query execution alone is not enough: it
cannot split the right side of an outer join, or a join whose partitioning is reused downstream.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by, empty_table, observe_metrics
from smelthouse.operators.skew import (
    SaltCounts,
    get_most_frequent_keys,
    hot_keys_from_counts,
    hot_keys,
    partition_salt,
    salt_count,
    get_shuffle_partitions,
)
from smelthouse.storage.scratch import (
    pin,
    materialize_partitions,
    materialize_with_aggregate,
    release_materialized,
)
from smelthouse.storage.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)

# For a partial broadcast: the maximum fraction of the broadcast threshold to use, and the minimum row coverage.
BROADCAST_FILL_RATIO = 0.75
MIN_BROADCAST_COVERAGE = 0.25

# Temporary columns. The random suffix avoids name collisions with input columns.
_KEY, _DRAWN_SALT, _ROW_SALT, _TABLE_SALT, _CELL, _MATCHED = (
    f"_{name}_{uuid.uuid4().hex[:8]}"
    for name in ("key", "drawn_salt", "row_salt", "table_salt", "cell", "matched")
)


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join specification. Null keys never match.

    Attributes:
        table: The lookup table. If it results from a shuffle, pass it through ``sizes.materialize_unless_small`` first.
        key: The join key expression on the input rows.
        table_key: The join key expression on the lookup table.
        columns: The columns to add to matching rows.
        unique: True if the table's keys are known to be unique, so none can be hot.
        hot: The table's hot keys, if already computed.
        hashed: True if a table partition fits in task memory, so a shuffle hash join can avoid the sort.
        row_keys: A materialized table with the distinct input keys as its first column, if
            :func:`optimize_lookups` has built one.
        hot_in_rows: The hot keys of the input rows, if already computed.
    """

    table: DataFrame
    key: Column
    table_key: Column
    columns: Sequence[Column | str] = ()
    unique: bool = False
    hot: SaltCounts | None = None
    hashed: bool = False
    row_keys: DataFrame | None = None
    hot_in_rows: SaltCounts | None = None

    @classmethod
    def by(cls, column: str, table: DataFrame, unique: bool = True) -> Lookup:
        """Create a lookup that joins on the shared ``column`` and adds all other columns of ``table``."""
        value_columns = [name for name in table.columns if name != column]
        return cls(table, F.col(column), F.col(column), value_columns, unique)

    @classmethod
    def presence(
        cls, table: DataFrame, key: Column, table_key: Column, flag_col: str
    ) -> Lookup:
        """Create a lookup on the table's distinct keys that adds ``flag_col``: true for a match, otherwise null."""
        keys = table.select(table_key.alias("key")).distinct()
        return cls(keys, key, F.col("key"), [F.lit(True).alias(flag_col)], unique=True)

    @property
    def entries(self) -> DataFrame:
        """The table projected to its join key and lookup columns."""
        return self.table.select(self.table_key.alias(_KEY), *self.columns)

    def table_salts(self) -> SaltCounts:
        if self.hot is not None:
            return self.hot
        return {} if self.unique else hot_keys(self.entries, F.col(_KEY))

    def row_salts(self, rows: DataFrame) -> SaltCounts:
        return (
            hot_keys(rows, self.key)
            if self.hot_in_rows is None
            else dict(self.hot_in_rows)
        )

    def prepared(self) -> Lookup:
        """Return a copy for repeated use, with its entries materialized and its hot keys precomputed."""
        entries = pin(self.entries)
        materialized = replace(
            self, table=entries, table_key=F.col(_KEY), columns=entries.columns[1:]
        )
        return replace(
            materialized,
            hot={} if fits_broadcast(entries) else materialized.table_salts(),
        )

    def narrowed(self, rows: DataFrame) -> Lookup:
        """Filter a large lookup to the keys in ``rows``, if they can be broadcast, to avoid shuffling it in full."""
        if fits_broadcast(self.entries):
            return self
        keys = (
            pin(rows.select(self.key.alias(_MATCHED)).distinct())
            if self.row_keys is None
            else self.row_keys
        )
        if not fits_broadcast(keys):
            return self
        keys = keys.select(keys[0].alias(_MATCHED))
        return replace(
            self,
            table=self.table.join(keys, self.table_key == F.col(_MATCHED), "left_semi"),
        )

    def most_used(self, rows: DataFrame) -> Lookup | None:
        """Return a lookup with all entries for as many of the most frequent keys in ``rows`` as can be broadcast.

        Return None if that subset covers too few rows or is still too large to broadcast.
        """
        entries, n_entries = materialize_with_aggregate(self.entries, F.count("*"))
        capacity = (
            BROADCAST_FILL_RATIO
            * n_entries
            * get_broadcast_threshold(rows.sparkSession)
            / max(estimate_size_bytes(entries), 1)
        )
        key_counts, n_rows = materialize_with_aggregate(
            count_by(rows, self.key.alias(_KEY)), F.sum("n_rows")
        )
        n_covered, min_frequency, subset = 0, 0, None
        for frequency, n_keys in sorted(
            count_by(key_counts.dropna(), "n_rows", name="n_keys").collect(),
            reverse=True,
        ):
            if (capacity := capacity - n_keys) < 0:
                break
            n_covered = n_covered + frequency * n_keys
            min_frequency = frequency
        if n_covered and n_covered >= MIN_BROADCAST_COVERAGE * n_rows:
            subset = pin(
                entries.join(
                    key_counts.filter(F.col("n_rows") >= min_frequency),
                    _KEY,
                    "left_semi",
                )
            )
        release_materialized(entries, key_counts)
        if subset is None or not fits_broadcast(subset):
            return None
        return replace(
            self, table=subset, table_key=F.col(_KEY), columns=subset.columns[1:]
        )


def optimize_lookups(rows: DataFrame, *lookups: Lookup) -> list[Lookup]:
    """Filter large lookups to the keys in ``rows`` and precompute the hot ones. Use the result only with ``rows``.

    A single scan counts the keys for all large tables, saving two scans per table. The counts are materialized.
    """
    by_name = {f"key{index}": lookup for index, lookup in enumerate(lookups)}
    if large_names := [
        name for name, lookup in by_name.items() if not fits_broadcast(lookup.entries)
    ]:
        keys = rows.select(*[by_name[name].key.alias(name) for name in large_names])
        counts = (
            keys.groupingSets([[name] for name in large_names], *large_names)
            .count()
            .dropna("all", subset=large_names)
        )
        counts, totals = observe_metrics(
            counts,
            **{
                name: F.sum(F.when(F.isnotnull(name), F.col("count")))
                for name in large_names
            },
        )
        lookup_name = F.coalesce(
            *[F.when(F.isnotnull(name), name) for name in large_names]
        )
        partitions = materialize_partitions(
            counts.withColumn("lookup", lookup_name), "lookup"
        )
        for name in large_names:
            if (key_counts := partitions.get(name)) is None:
                key_counts = empty_table(rows.sparkSession, keys.select(name).schema)
                hot = {}
            else:
                hot = hot_keys_from_counts(
                    key_counts.select(F.col(name).alias("key"), "count"),
                    totals.get[name],
                )
                # Keep the other columns; without them the optimizer would greatly underestimate the table size.
                key_counts = key_counts.select(name, *key_counts.drop(name).columns)
            by_name[name] = replace(by_name[name], row_keys=key_counts, hot_in_rows=hot)
    return [lookup.narrowed(rows) for lookup in by_name.values()]


def enrich(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join every lookup. Unmatched rows are kept with nulls; duplicate table keys cause fan-out."""
    return _join_all(rows, lookups, "left")


def enrich_sparingly(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Return the same rows as :func:`enrich` with less shuffling, for large inputs that are cheap to rescan.

    The smallest table above the broadcast threshold is partially broadcast, so rows with the most frequent keys
    skip that shuffle. Lookups must not depend on each other's columns, and the order of added columns is undefined.
    """
    spark = rows.sparkSession
    sizes = [estimate_size_bytes(lookup.entries) for lookup in lookups]
    threshold = get_broadcast_threshold(spark)
    n_partitions = get_shuffle_partitions(spark)
    full_lookups = [
        replace(lookup, hashed=size <= threshold * n_partitions)
        for lookup, size in zip(lookups, sizes, strict=True)
    ]
    large_indices = [index for index, size in enumerate(sizes) if size > threshold > 0]
    lookup_to_split = (
        full_lookups[min(large_indices, key=sizes.__getitem__)]
        if large_indices
        else None
    )
    if lookup_to_split is None or (subset := lookup_to_split.most_used(rows)) is None:
        return enrich(rows, *_order_lookups_by_width(full_lookups))
    keys = subset.table.select(F.col(_KEY).alias(_MATCHED))
    condition = subset.key == F.col(_MATCHED)
    partial_lookups = [
        subset if lookup is lookup_to_split else lookup for lookup in full_lookups
    ]
    frequent_rows = enrich(
        rows.join(keys, condition, "left_semi"),
        *_order_lookups_by_width(partial_lookups),
    )
    return frequent_rows.unionByName(
        enrich(
            rows.join(keys, condition, "left_anti"),
            *_order_lookups_by_width(full_lookups),
        )
    )


def inner_join_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner-join a lookup."""
    return _join_all(rows, [lookup], "inner")


def find_orphans(
    rows: DataFrame, parent: DataFrame, key: Column, parent_key: Column
) -> DataFrame:
    """Return the rows whose non-null key has no match in ``parent``. Null or duplicate parent keys have no effect."""
    return _join_all(
        rows.filter(key.isNotNull()),
        [Lookup.presence(parent, key, parent_key, "found")],
        "left_anti",
    )


def not_in(
    rows: DataFrame, parent: DataFrame, key: Column, parent_key: Column
) -> DataFrame:
    """Filter with SQL's three-valued ``NOT IN``: keep all rows if the parent is empty, none if it has a null key.

    Spark's native ``NOT IN`` broadcasts the parent regardless of size. This version can use a shuffle join.
    """
    n_parent_rows, n_null_keys = parent.agg(
        F.count("*"), F.count_if(parent_key.isNull())
    ).first()
    if n_parent_rows == 0:
        return rows
    return (
        rows.filter(F.lit(False))
        if n_null_keys
        else find_orphans(rows, parent, key, parent_key)
    )


def _order_lookups_by_width(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Order lookups to keep shuffled rows narrow. Broadcast joins that add string columns run after the shuffles."""

    def sort_key(lookup: Lookup) -> tuple[bool, int]:
        n_string_columns = sum(
            dtype == "string" for _, dtype in lookup.entries.dtypes[1:]
        )
        return n_string_columns > 0 and fits_broadcast(lookup.entries), n_string_columns

    return sorted(lookups, key=sort_key)


def _join_all(rows: DataFrame, lookups: Sequence[Lookup], how: str) -> DataFrame:
    tables = [lookup.entries for lookup in lookups]
    broadcastable = [fits_broadcast(table) for table in tables]
    # Salting blocks predicate pushdown. Generate the salt once, here, so filters can still move below every shuffle.
    joined = (
        rows
        if all(broadcastable)
        else rows.withColumn(_DRAWN_SALT, partition_salt(rows.sparkSession))
    )
    sampled_key, hot_in_rows, fanouts = None, {}, []
    for lookup, table, can_broadcast in zip(
        lookups, tables, broadcastable, strict=True
    ):
        keyed = joined.drop(_KEY, _CELL).withColumn(_KEY, lookup.key)
        if can_broadcast:
            joined = keyed.join(table, _KEY, how).drop(_KEY)
            continue
        shuffled_by_key = lookup.key is sampled_key and _CELL in joined.columns
        # Detect hot keys on the original rows so that sampling does not execute the earlier joins.
        if lookup.key is not sampled_key:
            sampled_key = lookup.key
            hot_in_rows = lookup.row_salts(rows)
        for fanout_rows, n_salts in fanouts:
            for key in get_most_frequent_keys(fanout_rows, lookup.key):
                hot_in_rows[key] = max(n_salts, hot_in_rows.get(key, 1))
        hot_in_table = lookup.table_salts()
        # Reuse the existing partitioning if this join has the same key and salts as the previous one.
        reuse_partitioning = shuffled_by_key and not hot_in_table and not fanouts
        joined = _salted_join(
            joined if reuse_partitioning else keyed,
            table,
            how,
            hot_in_rows,
            hot_in_table,
            lookup.hashed,
        )
        if hot_in_table:
            # Rows matching the table's hot keys have fanned out, so their keys are also hot in any later join.
            fanouts.append(
                (
                    rows.filter(lookup.key.isin(*hot_in_table)),
                    max(hot_in_table.values()),
                )
            )
    return joined.drop(_DRAWN_SALT, _KEY, _CELL)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    how: str,
    hot_in_rows: SaltCounts,
    hot_in_table: SaltCounts,
    hashed: bool,
) -> DataFrame:
    """Join on the key and a combined salt. A skewed side is salted, and the other is replicated across its salts."""
    key = F.col(_KEY)
    base_salt = F.col(_DRAWN_SALT)
    spark = rows.sparkSession
    if _CELL not in rows.columns:
        rows = rows.withColumn(
            _ROW_SALT,
            F.when(key.isNull(), base_salt).otherwise(
                base_salt % _salt_count_for_key(hot_in_rows)
            ),
        )
        rows = _with_combined_salt(
            _replicate_across_salts(rows, _TABLE_SALT, hot_in_table)
        )
    table = table.withColumn(
        _TABLE_SALT,
        (
            partition_salt(spark) % _salt_count_for_key(hot_in_table)
            if hot_in_table
            else F.lit(0)
        ),
    )
    table = _with_combined_salt(
        _replicate_across_salts(table, _ROW_SALT, hot_in_rows)
    ).drop(_TABLE_SALT)
    if hot_in_table:
        # Give each replica of a row a different salt so that they stay spread out in later joins.
        rows = rows.withColumn(
            _DRAWN_SALT, (base_salt + F.col(_TABLE_SALT)) % salt_count(spark)
        )
    table = table.withColumn(_MATCHED, F.lit(True))
    joined = rows.drop(_TABLE_SALT).join(
        table.hint("shuffle_hash") if hashed else table, [_KEY, _CELL], how
    )
    if how == "left" and hot_in_table:
        # These keys exist in the table, so an unmatched replica only reflects an unused salt and must be dropped.
        joined = joined.filter(
            F.col(_MATCHED) | key.isNull() | ~key.isin(*hot_in_table)
        )
    return joined.drop(_MATCHED)


def _salt_count_for_key(hot: SaltCounts) -> Column:
    if not hot:
        return F.lit(1)
    salt_counts = F.create_map(
        *[F.lit(value) for entry in hot.items() for value in entry]
    )
    return F.when(F.col(_KEY).isin(*hot), salt_counts[F.col(_KEY)]).otherwise(1)


def _replicate_across_salts(side: DataFrame, name: str, hot: SaltCounts) -> DataFrame:
    return side.withColumn(
        name,
        (
            F.explode(F.sequence(F.lit(0), _salt_count_for_key(hot) - 1))
            if hot
            else F.lit(0)
        ),
    )


def _with_combined_salt(side: DataFrame) -> DataFrame:
    """Combine the row salt and the table salt into one join column.

    One bit of the key's hash is added to stop the optimizer from constant-folding the column on either side.
    The full hash would add four incompressible bytes to every shuffled row.
    """
    combined_salt = F.col(_ROW_SALT).cast("bigint") * salt_count(
        side.sparkSession
    ) + F.col(_TABLE_SALT)
    return side.withColumn(_CELL, combined_salt + F.hash(_KEY).bitwiseAND(1)).drop(
        _ROW_SALT
    )
