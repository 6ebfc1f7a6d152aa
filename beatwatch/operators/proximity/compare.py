"""Task-local neighbor search: match each probe to the in-range targets of its own box.

Each query takes the rows of complete boxes, sorted by box, and returns one result per row.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from beatwatch.operators.components import find_component_roots
from beatwatch.operators.proximity.reach import AXES, Reach

# _BLOCK_PAIRS comparisons fit in a core's cache. _BLOCK_TARGETS or fewer are not worth splitting.
_BLOCK_PAIRS = 40_000
_BLOCK_TARGETS = 64

# Row indexes into the coordinate matrix.
_PLACE, _TIME, _BOX = slice(0, 3), 3, 4


def sum_neighbor_weights(
    rows: pa.Table, reach: Reach, weights: np.ndarray
) -> np.ndarray:
    """Sum each column of ``weights`` over the targets in range. Each box must be sorted by time."""
    times = rows["t"].to_numpy()
    earliest, latest = (times + offset for offset in reach.offsets("t"))
    weights, sums = weights.astype(float), np.zeros(weights.shape)
    for probes, targets, adjacency in _blocks(rows, reach, at_any_time=True):
        if adjacency is None:
            prefix_sums = np.cumsum(np.insert(weights[targets], 0, 0, axis=0), axis=0)
            start = np.searchsorted(times[targets], earliest[probes], "left")
            stop = np.searchsorted(times[targets], latest[probes], "right")
            block_sums = prefix_sums.take(stop, 0) - prefix_sums.take(start, 0)
        else:
            block_sums = adjacency.astype(float) @ weights.take(targets, 0)
        sums[probes] = sums.take(probes, 0) + block_sums
    return sums.astype(np.int64)


def find_first_neighbor(rows: pa.Table, reach: Reach) -> pa.Array:
    """Return the index of each probe's first target in range, or null if there is none."""
    sentinel = len(rows)
    first = np.full(sentinel, sentinel)

    def may_improve(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return first[probes] > targets[0]

    for probes, targets, adjacency in _blocks(rows, reach, may_improve):
        block_first = (
            targets[0]
            if adjacency is None
            else np.where(adjacency, targets, sentinel).min(1)
        )
        first[probes] = np.minimum(first[probes], block_first)
    return pa.array(first, mask=first == sentinel)


def find_neighbors_up_to(
    rows: pa.Table, reach: Reach, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's neighbor count and a row of neighbor indexes, capped at ``limit``."""
    counts = np.zeros(len(rows), np.int64)
    neighbors = np.zeros((len(rows), limit), np.int64)

    def is_below_limit(probes: np.ndarray, _: np.ndarray) -> np.ndarray:
        return counts[probes] < limit

    for probes, targets, adjacency in _blocks(rows, reach, is_below_limit):
        if adjacency is None:
            adjacency = np.ones((len(probes), min(len(targets), limit)), bool)
        probe_idx, target_idx = np.nonzero(adjacency)
        slot = (
            counts[probes[probe_idx]]
            + np.arange(len(probe_idx))
            - np.searchsorted(probe_idx, probe_idx)
        )
        in_bounds = slot < limit
        neighbors[probes[probe_idx[in_bounds]], slot[in_bounds]] = targets[
            target_idx[in_bounds]
        ]
        counts[probes] += adjacency.sum(1)
    return np.minimum(counts, limit), neighbors


def has_neighbor_of_other_kind(
    rows: pa.Table, reach: Reach, kinds: np.ndarray
) -> np.ndarray:
    """Return whether each probe has a neighbor of another kind, stopping at the first match."""
    has_match = np.zeros(len(rows), bool)

    def may_match(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        probe_kinds = kinds[probes]
        target_kinds = kinds[targets]
        return ~has_match[probes] & (
            (probe_kinds != target_kinds.min()) | (probe_kinds != target_kinds.max())
        )

    for probes, targets, adjacency in _blocks(rows, reach, may_match):
        if adjacency is not None:
            probes = probes[
                (adjacency & (kinds[targets] != kinds[probes, None])).any(1)
            ]
        has_match[probes] = True
    return has_match


def chain_roots(rows: pa.Table, reach: Reach) -> pa.Array:
    """Return the minimum ``root`` in each row's component. Rows sharing a root start connected."""
    roots, labels = np.unique(rows["root"], return_inverse=True)

    def may_be_disconnected(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (labels[probes] != labels[targets].min()) | (
            labels[probes] != labels[targets].max()
        )

    def merge_labels(edges: list[np.ndarray]) -> np.ndarray:
        return (
            find_component_roots(len(roots), *labels[np.hstack(edges)])[labels]
            if edges
            else labels
        )

    # Merge labels periodically as edges accumulate, so already connected rows are skipped.
    edges, num_edges = [], 0
    for block in _blocks(rows, reach, may_be_disconnected):
        edges.append(_spanning_edges(*block))
        num_edges += edges[-1].shape[1]
        if num_edges > len(rows):
            labels, edges, num_edges = merge_labels(edges), [], 0
    return pa.array(roots[merge_labels(edges)])


def _spanning_edges(
    probes: np.ndarray, targets: np.ndarray, adjacency: np.ndarray | None
) -> np.ndarray:
    """Return a reduced 2xN edge list with the same connectivity as all in-range pairs.

    Each probe links to its first target (its hub), and each hub to all targets of its probes.
    """
    if adjacency is None:
        members = np.concatenate([probes, targets])
        return np.array([members, np.full(len(members), targets[0])])
    probes = probes[adjacency.any(1)]
    adjacency = adjacency[adjacency.any(1)]
    first = adjacency.argmax(1)
    order = np.argsort(first)
    hubs, starts = np.unique(first[order], return_index=True)
    hub_idx, target_idx = np.nonzero(np.logical_or.reduceat(adjacency[order], starts))
    return np.hstack(
        [[probes, targets[first]], [targets[hubs[hub_idx]], targets[target_idx]]]
    )


def _blocks(
    rows: pa.Table,
    reach: Reach,
    probe_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    at_any_time: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield ascending probe and target indexes with their adjacency matrix, or None if all match.

    Targets are split recursively, as in a k-d tree. A probe descends only into halves that pass
    ``probe_filter`` and partially overlap its range, so cost depends on the range boundary rather
    than the size of a dense cluster. With ``at_any_time``, None only means that all pairs match
    spatially, and the caller must check the time bounds.
    """
    points = _coordinates(rows)
    earliest, latest = reach.offsets("t")
    axis_scales = np.array([*map(reach.box_side, AXES), 1e-9])

    stack = [(np.flatnonzero(rows["is_probe"]), np.flatnonzero(rows["is_target"]))]
    while stack:
        probes, targets = stack.pop()
        if probe_filter and len(targets):
            probes = probes[probe_filter(probes, targets)]
        if not len(probes) or not len(targets):
            continue
        probe_coords = points.take(probes, 1)
        target_coords = points.take(targets, 1)
        low = target_coords.min(1, keepdims=True)
        high = target_coords.max(1, keepdims=True)
        intersects, covers = _overlap(
            low - probe_coords, high - probe_coords, reach, at_any_time
        )
        if covers.any():
            yield probes[covers], targets, None
        probes = probes[intersects & ~covers]

        if len(targets) > _BLOCK_TARGETS and len(probes) * len(targets) > _BLOCK_PAIRS:
            extent = (high - low).ravel()
            if at_any_time and extent[_TIME] <= 2 * (latest - earliest):
                extent[_TIME] = 0
            mid = len(targets) // 2
            partitioned = targets[
                np.argpartition(target_coords[(extent / axis_scales).argmax()], mid)
            ]
            halves = sorted(
                map(np.sort, np.split(partitioned, [mid])), key=lambda half: -half[0]
            )
            stack += [(probes, half) for half in halves]
        else:
            step = max(_BLOCK_PAIRS // len(targets), 1)
            for start in range(0, len(probes), step):
                block = probes[start : start + step]
                yield block, targets, _adjacency_matrix(
                    points.take(block, 1), target_coords, reach
                )


def _coordinates(rows: pa.Table) -> np.ndarray:
    """Return a 5xN matrix: the four axes, relative to each box's first row, and the box index."""
    _, box_starts, box_idx = np.unique(
        rows["box"], return_index=True, return_inverse=True
    )
    axes = [rows[axis].to_numpy() for axis in AXES]
    return np.array(
        [*(values - values[box_starts][box_idx] for values in axes), box_idx],
        dtype=float,
    )


def _overlap(
    low_offsets: np.ndarray, high_offsets: np.ndarray, reach: Reach, at_any_time: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Test if each probe's range intersects and covers a bounding box, given the corner offsets."""
    earliest, latest = reach.offsets("t")

    def is_within_radius(offsets: np.ndarray) -> np.ndarray:
        squared_distances = np.einsum("ij,ij->j", offsets[_PLACE], offsets[_PLACE])
        return (squared_distances <= reach.chord**2) & (offsets[_BOX] == 0)

    intersects = is_within_radius(np.minimum(np.maximum(low_offsets, 0), high_offsets))
    intersects &= (high_offsets[_TIME] >= earliest) & (low_offsets[_TIME] <= latest)
    covers = intersects & is_within_radius(np.maximum(-low_offsets, high_offsets))
    if not at_any_time:
        covers &= (low_offsets[_TIME] >= earliest) & (high_offsets[_TIME] <= latest)
    return intersects, covers


def _adjacency_matrix(
    probes: np.ndarray, targets: np.ndarray, reach: Reach
) -> np.ndarray:
    """Build the adjacency matrix for probes whose range intersects the targets' bounding box."""
    probe_xyz = probes[_PLACE]
    target_xyz = targets[_PLACE]
    closeness = 2 * target_xyz.T @ probe_xyz
    closeness -= np.square(target_xyz).sum(0)[:, None]
    adjacency = closeness >= np.square(probe_xyz).sum(0) - reach.chord**2
    earliest, latest = (probes[_TIME] + offset for offset in reach.offsets("t"))
    adjacency &= (targets[_TIME, :, None] >= earliest) & (
        targets[_TIME, :, None] <= latest
    )
    if targets[_BOX, 0] != targets[_BOX, -1]:
        adjacency &= targets[_BOX, :, None] == probes[_BOX]
    return adjacency.T
