"""Minimum-cost flow from sources to sinks by successive shortest paths. Operates on per-shard totals, not rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the cheapest source-by-sink flow matrix that allocates all supply, given integer per-unit ``costs``."""
    excess = np.array(supplies, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    if excess.sum() > spare_capacity.sum():
        raise ValueError(
            f"capacities of {spare_capacity.sum()} cannot hold {excess.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    while excess.any():
        distances, prev_source, prev_sink = _shortest_paths(costs, flow, excess > 0)
        sink = np.where(spare_capacity > 0, distances, np.inf).argmin()
        min_distance = distances[sink]
        forward_arcs = [(prev_source[sink], sink)]
        backward_arcs = []
        while (via_sink := prev_sink[forward_arcs[-1][0]]) >= 0:
            backward_arcs.append((forward_arcs[-1][0], via_sink))
            forward_arcs.append((prev_source[via_sink], via_sink))
        _augment(flow, excess, spare_capacity, forward_arcs, backward_arcs)
        # Any direct arc with the same cost is also a shortest path, so augment it without another search.
        for source in np.flatnonzero(excess):
            for sink in np.flatnonzero(
                (costs[source] == min_distance) & (spare_capacity > 0)
            ):
                if not excess[source]:
                    break
                _augment(flow, excess, spare_capacity, [(source, sink)], [])
    return flow


def _shortest_paths(
    costs: np.ndarray, flow: np.ndarray, has_excess: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run Bellman-Ford on the residual network, where backward arcs cancel existing flow at negated cost.

    Returns each sink's distance, each sink's predecessor source, and each source's predecessor sink (-1 if none).
    """
    source_dist = np.where(has_excess, 0, np.inf)
    sink_dist = np.full(costs.shape[1], np.inf)
    prev_source = np.zeros(len(sink_dist), int)
    prev_sink = np.full(len(source_dist), -1)
    while True:
        forward_dist = source_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < sink_dist
        if not improved.any():
            return sink_dist, prev_source, prev_sink
        sink_dist[improved], prev_source[improved] = (
            forward_dist.min(axis=0)[improved],
            forward_dist.argmin(axis=0)[improved],
        )
        backward_dist = np.where(flow > 0, sink_dist - costs, np.inf)
        improved = backward_dist.min(axis=1) < source_dist
        source_dist[improved], prev_sink[improved] = (
            backward_dist.min(axis=1)[improved],
            backward_dist.argmin(axis=1)[improved],
        )


def _augment(
    flow: np.ndarray,
    excess: np.ndarray,
    spare_capacity: np.ndarray,
    forward_arcs: list,
    backward_arcs: list,
) -> None:
    """Push the bottleneck flow along an augmenting path, whose arcs are ordered from sink to source."""
    source = forward_arcs[-1][0]
    sink = forward_arcs[0][1]
    bottleneck = min(
        excess[source], spare_capacity[sink], *(flow[arc] for arc in backward_arcs)
    )
    for arcs, sign in ((forward_arcs, 1), (backward_arcs, -1)):
        for arc in arcs:
            flow[arc] += sign * bottleneck
    excess[source] -= bottleneck
    spare_capacity[sink] -= bottleneck
