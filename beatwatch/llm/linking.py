"""Connected components under a pairwise predicate in groups of any size, without a self-join.

Members are compared in tiles of bounded size. Each tile compares only members that it has not yet
connected and emits one edge per member, so a group of near-duplicates takes linear time.

A group too large for one tile is hash-partitioned into tiles twice, with different seeds, which
connects most of it. Members outside its largest component ("strays") are then compared with all
others, block by block. If there are many strays, as with pages generated from one template, members
that provably have no match are filtered out first, and the rest are compared with the group's most
typical member (the hub). No edge that would merge two components is missed.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from beatwatch.llm.batches import map_batches, slice_batches
from beatwatch.llm.findings import materialize_with_join_hint
from beatwatch.llm.minhash import PairPredicate
from beatwatch.operators.components import connected_components, find_component_roots
from beatwatch.scratch import materialize

# A member's weight is max(payload bytes, LEAST_WEIGHT), which bounds both bytes and rows per tile.
LEAST_WEIGHT = 2**12
TILE_WEIGHT = 128 * LEAST_WEIGHT
BLOCK_WEIGHT = 1024 * LEAST_WEIGHT


def find_components_within_groups(
    members: DataFrame,
    predicate_factory: Callable[[pa.Array], PairPredicate],
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by its smallest node.

    ``members`` has one row per ``group`` and ``node``, with the node's ``payload``. Two members of
    a group share an edge if they satisfy the predicate that ``predicate_factory`` builds from a
    column of payloads.

    ``prefilter`` takes members and returns those that could match within their group, each with an
    ``oddity`` score. Members with lower scores are more likely to have many matches.
    """
    weight = greatest(octet_length("payload"), lit(LEAST_WEIGHT))
    members = materialize(members.select("group", "node", "payload")).withColumn(
        "weight", weight
    )
    tile_counts = members.groupBy("group").agg(_n_tiles())
    oversized_groups = materialize_with_join_hint(
        tile_counts.filter(col("n_tiles") > 1)
    )

    salted_keys = [
        xxhash64("group", lit(seed), _lot(seed, col("n_tiles"))) for seed in (1, 2)
    ]
    tile_keys = when(isnull("n_tiles"), array("group")).otherwise(array(*salted_keys))
    tiled_members = members.join(oversized_groups, "group", "left").withColumn(
        "tile", explode(tile_keys)
    )
    components = materialize(
        connected_components(_find_tile_edges(tiled_members, predicate_factory))
    )
    if oversized_groups.isEmpty():
        return components

    def merge_components(extra_tiles: DataFrame) -> DataFrame:
        return materialize(
            connected_components(
                _find_tile_edges(extra_tiles, predicate_factory).union(components)
            )
        )

    unresolved_members, stray_blocks = _find_unresolved_groups(
        members.join(oversized_groups, "group", "semi"), components
    )
    if stray_blocks > 1 and prefilter:
        candidates = materialize(prefilter(unresolved_members.select(*members.columns)))
        components = merge_components(_build_hub_tiles(candidates))
        unresolved_members, stray_blocks = _find_unresolved_groups(
            candidates, components
        )
    return (
        merge_components(_stray_tiles(unresolved_members))
        if stray_blocks
        else components
    )


def _n_tiles() -> Column:
    return ceil(F.sum("weight") / TILE_WEIGHT).alias("n_tiles")


def _lot(seed: int, choices: Column) -> Column:
    return pmod(xxhash64("group", "node", lit(seed)), choices)


def _find_unresolved_groups(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of multi-component groups and the maximum ``stray_blocks`` of any group.

    Each row has its ``component``, its group's largest component by weight (``main_component``),
    and the block counts for that component (``main_blocks``) and the rest (``stray_blocks``).
    """
    members = members.join(materialize_with_join_hint(components), "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    stray_weight = col("weight") - col("main.weight")
    unresolved_groups = materialize_with_join_hint(
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "component")).alias("main"),
            F.sum("weight").alias("weight"),
        )
        .filter(stray_weight > 0)
        .select(
            "group",
            col("main.component").alias("main_component"),
            ceil(col("main.weight") / BLOCK_WEIGHT).alias("main_blocks"),
            ceil(stray_weight / BLOCK_WEIGHT).alias("stray_blocks"),
        )
    )
    return (
        members.join(unresolved_groups, "group"),
        unresolved_groups.agg(F.max("stray_blocks")).first()[0] or 0,
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Split each group into tiles, replicating its hub (lowest ``oddity``) to every tile."""
    hub_node = F.min(struct("oddity", "node"))["node"].alias("hub")
    hubs = materialize_with_join_hint(
        members.groupBy("group").agg(hub_node, _n_tiles())
    )
    all_buckets = sequence(lit(0), col("n_tiles") - 1)
    own_bucket = _lot(4, col("n_tiles"))
    buckets = when(col("node") == col("hub"), all_buckets).otherwise(array(own_bucket))
    bucketed_members = members.join(hubs, "group").withColumn("lot", explode(buckets))
    return bucketed_members.withColumn("tile", xxhash64("group", "lot"))


def _stray_tiles(crowds: DataFrame) -> DataFrame:
    """Build tiles pairing each stray block with every block in its group, with components as nodes."""
    is_stray = col("component") != col("main_component")
    stray_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    own_block = when(is_stray, _lot(3, stray_blocks)).otherwise(
        stray_blocks + _lot(3, main_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_stray, stray_blocks + main_blocks).otherwise(stray_blocks) - 1
    )
    tile_key = xxhash64(
        "group", least(own_block, "partner"), greatest(own_block, "partner")
    )
    return crowds.withColumn("partner", explode(partner_blocks)).select(
        tile_key.alias("tile"), col("component").alias("node"), "payload"
    )


def _find_tile_edges(
    tiled_members: DataFrame, predicate_factory: Callable[[pa.Array], PairPredicate]
) -> DataFrame:
    """Return distinct edges (``node``, ``other``) that span the components within each tile."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(slice_batches(batches, "payload")):
            tiles = batch["tile"].to_numpy()
            nodes = batch["node"].to_numpy()
            root_nodes = nodes[
                _find_tile_roots(tiles, nodes, predicate_factory(batch["payload"]))
            ]
            yield pa.record_batch({"node": nodes, "other": root_nodes}).filter(
                nodes != root_nodes
            )

    partitioned_df = tiled_members.select("tile", "node", "payload").repartition("tile")
    partitioned_df = partitioned_df.sortWithinPartitions("tile", "node")
    return map_batches(
        partitioned_df, generate_edges, "node bigint, other bigint"
    ).distinct()


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches. The input must be sorted by tile."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tiles = buffer["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield buffer[:last_tile_start]
            buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer


def _find_tile_roots(
    tiles: np.ndarray, nodes: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Return each row's root: the index of the first row in its tile that it is connected to.

    Comparisons are vectorised across tiles, testing rows 1, 2, 3, ... positions apart. A tile is
    skipped once it is fully connected. Rows with the same node start out connected.
    """
    rows = np.arange(len(tiles))
    tile_starts = np.searchsorted(tiles, tiles, "left")
    tile_ends = np.searchsorted(tiles, tiles, "right")
    is_node_start = (rows == tile_starts) | (nodes != np.roll(nodes, 1))
    roots = np.maximum.accumulate(np.where(is_node_start, rows, 0))
    for distance in count(1):
        rows = rows[rows + distance < tile_ends[rows]]
        if len(rows) == 0:
            return roots
        candidates = rows[roots[rows] != roots[rows + distance]]
        matches = candidates[predicate(candidates, candidates + distance)]
        if len(matches):
            roots = find_component_roots(
                len(roots), roots[matches], roots[matches + distance]
            )[roots]
            is_disconnected = np.zeros(len(roots), bool)
            is_disconnected[tile_starts[roots != tile_starts]] = True
            rows = rows[is_disconnected[tile_starts[rows]]]
