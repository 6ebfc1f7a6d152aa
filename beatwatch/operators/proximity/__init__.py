"""Exact spatiotemporal range queries that avoid materializing all matching pairs.

A *probe* is a query row; a *target* is a candidate neighbor that may be within its range.
Both have ``latitude``, ``longitude`` and ``event_time`` columns, and one row may be both.

* :mod:`.questions` defines the queries: sums, counts, other-kind matches, minimums and chains.
* :mod:`.boxes` partitions space and time into boxes that co-locate probes with targets in range.
* :mod:`.grains` resolves most of a dense cluster in bulk, where the query allows it.
* :mod:`.crowds` splits skewed boxes that hold too many rows for one task.
* :mod:`.compare` compares the probes and targets within a task.
"""

from beatwatch.operators.proximity.boxes import around
from beatwatch.operators.proximity.questions import (
    chains_within,
    counts_within,
    find_crowds,
    least_within,
    other_within,
    sums_within,
)
from beatwatch.operators.proximity.reach import Reach

__all__ = [
    "Reach",
    "around",
    "chains_within",
    "counts_within",
    "find_crowds",
    "least_within",
    "other_within",
    "sums_within",
]
