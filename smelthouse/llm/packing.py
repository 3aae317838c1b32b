"""Best-fit bin packing of pieces into sequences, in bulk-synchronous steps.

In each step, the pending pieces and the gaps (remaining capacity) of the open sequences are range-sorted together,
largest first. A scan in that order pushes gaps onto a stack, and each piece pops the top one: the smallest free gap
that fits it. The stack depth is a running total, so all range partitions are scanned in parallel. This also
resolves conflicts: when pieces compete for a gap, the first in rank gets it and each subsequent one gets the gap
one level deeper. The gaps are then updated, and the step repeats for the unmatched pieces.

Sequences are opened only when certain to be needed, so the result is close to best-fit decreasing. The number
of steps depends on the capacity and the length distribution, not on the number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smelthouse.frames import count_by, union_all
from smelthouse.llm.texts import unique_column_name
from smelthouse.operators.numbering import add_running_totals
from smelthouse.storage.scratch import pin

_SEQUENCES_PER_TASK = 1_000_000


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length`` into sequences no longer than ``capacity``, using best fit to keep their number low.

    Adds ``sequence_id`` and ``offset`` (contiguous from 0), replacing any existing columns with those names.
    Duplicate rows are packed individually, and rows of equal length in input order. Rows whose length is null,
    below 1 or above the capacity cannot be packed and get nulls. Empty input produces no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    id_col = unique_column_name(pieces, "item")
    indexed = pin(pieces.withColumn(id_col, F.monotonically_increasing_id()))
    state = indexed.filter(F.col("length").between(1, capacity)).select(
        F.lit(False).alias("is_gap"),
        F.col(id_col).alias("id"),
        F.col("length").cast("bigint").alias("size"),
    )
    step_assignments = [
        pieces.sparkSession.createDataFrame(
            [], "taker bigint, id bigint, offset bigint"
        )
    ]
    n_sequences = 0
    while step := _PackingStep.after(state, capacity):
        result = pin(
            _apply_assignments(
                _match_pieces_to_slots(
                    _build_pieces_and_slots(state, step, n_sequences)
                ),
                capacity,
            )
        )
        step_assignments.append(
            result.filter(F.isnotnull("taker")).select("taker", "id", "offset")
        )
        state = result.filter((F.col("seat") == 0) & (F.col("size") > 0)).select(
            *state.columns
        )
        n_sequences += step.n_opened
    assignments = union_all(step_assignments).toDF(id_col, "sequence_id", "offset")
    return indexed.join(assignments, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _PackingStep:
    """Parameters shared by all range partitions during one packing step.

    A gap provides one slot for each time the ``longest`` pending piece fits in it, up to ``max_seats``.
    """

    capacity: int
    longest: int
    shortest: int
    max_seats: int
    n_opened: int

    @classmethod
    def after(cls, state: DataFrame, capacity: int) -> _PackingStep | None:
        """Plan the next step from histograms of piece and gap sizes. Return None if no pieces are pending."""
        piece_counts, gap_counts = counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, n_rows in count_by(state, "is_gap", "size").collect():
            counts[int(is_gap), size] = n_rows
        if not piece_counts.any():
            return None
        shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        n_opened = _sequences_needed(piece_counts, gap_counts, longest)
        gap_counts[capacity] += n_opened
        slots = np.arange(capacity + 1) // longest
        feasible_limits = (
            n
            for n in range(1, slots[-1])
            if gap_counts @ np.minimum(slots, n) >= piece_counts.sum()
        )
        return cls(
            capacity, longest, shortest, next(feasible_limits, int(slots[-1])), n_opened
        )


def _sequences_needed(
    piece_counts: np.ndarray, gap_counts: np.ndarray, longest: int
) -> int:
    """Return a lower bound on the number of additional sequences needed.

    The count bound includes only pieces nearly as long as the longest, so that they are paired before shorter
    ones fill the gaps. Once all pieces are short, the volume that does not fit in existing gaps is also a bound.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    per_sequence = capacity // longest + capacity // longest // 3
    min_size = capacity // (per_sequence + 1) + 1

    def max_excess(by_size: np.ndarray) -> int:
        return max(int(np.cumsum(by_size[::-1]).max()), 0)

    count_bound = -(
        -max_excess(
            piece_counts * (sizes >= min_size) - gap_counts * (sizes // min_size)
        )
        // per_sequence
    )
    volume_bound = -(-max_excess((piece_counts - gap_counts) * sizes) // capacity)
    return max(count_bound, volume_bound) if per_sequence >= 3 else count_bound


def _build_pieces_and_slots(
    state: DataFrame, step: _PackingStep, n_sequences: int
) -> DataFrame:
    """Return one row per pending piece and one per gap slot, including the slots of newly opened sequences."""
    n_tasks = 1 + step.n_opened // _SEQUENCES_PER_TASK
    new_sequences = state.sparkSession.range(
        n_sequences, n_sequences + step.n_opened, numPartitions=n_tasks
    )
    new_gaps = new_sequences.select(
        F.lit(True).alias("is_gap"), "id", F.lit(step.capacity).alias("size")
    )
    n_slots = F.least(
        F.floor(F.col("size") / step.longest), F.lit(step.max_seats)
    ).cast("int")
    slots = F.sequence(F.lit(0), F.greatest(n_slots - 1, F.lit(0)))
    return (
        state.filter(F.col("size") >= step.shortest)
        .unionByName(new_gaps)
        .withColumn("seat", F.explode(slots))
    )


def _match_pieces_to_slots(pieces_and_slots: DataFrame) -> DataFrame:
    """Return all slots with the id (``taker``) and length (``taken``) of any matched piece, plus unmatched pieces."""
    stack_ops = pieces_and_slots.withColumn(
        "move", F.when(F.col("is_gap"), 1).otherwise(-1)
    )
    rank = -F.col("move") * F.col("id")
    with_depth = add_running_totals(
        stack_ops, [F.desc("size"), F.desc("is_gap"), rank, "seat"], "move"
    )
    # The scan crosses each depth at most twice per size, so many equal-length pieces do not skew the window.
    depth_window = Window.partitionBy(
        F.col("running_total") - F.col("is_gap").cast("int")
    ).orderBy("position")
    piece = F.when(~F.col("is_gap"), F.struct("id", "size"))
    is_matched = F.lag("is_gap", 1, False).over(depth_window)
    with_matches = with_depth.withColumns(
        {"after": F.lead(piece).over(depth_window), "seated": is_matched}
    )
    return with_matches.filter(F.col("is_gap") | ~F.col("seated")).select(
        *pieces_and_slots.columns,
        F.col("after.id").alias("taker"),
        F.coalesce("after.size", F.lit(0)).alias("taken"),
    )


def _apply_assignments(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the offset of each assigned piece and the remaining size of each gap."""
    gap_window = Window.partitionBy("is_gap", "id").orderBy(F.desc("seat"))
    running_length = F.sum("taken").over(
        gap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = capacity - F.col("size") + running_length - F.col("taken")
    return matched.withColumns(
        {"offset": offset, "size": F.col("size") - running_length}
    ).drop("taken")
