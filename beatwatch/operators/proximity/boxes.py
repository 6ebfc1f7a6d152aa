"""Spatiotemporal grid partitioning. A row may be replicated to more than one ``box``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence, when, xxhash64

from beatwatch.functions import geo
from beatwatch.functions.clock import epoch_micros
from beatwatch.operators.joins import materialize_lookup, size_in_bytes, with_join_hint
from beatwatch.operators.proximity.reach import AXES, Reach
from beatwatch.scratch import materialize, materialize_with_metrics

# A box with more rows is skewed. Its splits hold at most about this many probes and targets.
BOX_ROWS = 100_000


class SkewedBoxes(NamedTuple):
    """The skewed boxes of a set of points, if any. Reusable for any subset of those points."""

    boxes: DataFrame | None


def replicate_to_boxes(
    points: DataFrame,
    reach: Reach,
    columns: Sequence[str],
    is_probe: Column | None = None,
) -> DataFrame:
    """Assign each probe to its own box and replicate each target to all boxes that can reach it.

    ``is_probe`` distinguishes probes from targets; by default every point is both. Each output row
    has the given ``columns``, its coordinates, its box and its probe and target flags for that box.
    """
    rows = points.select(
        *columns,
        *[coordinate.alias(axis) for axis, coordinate in _coordinates().items()],
        (lit(True) if is_probe is None else is_probe).alias("is_probe"),
        (lit(True) if is_probe is None else ~is_probe).alias("is_target"),
    )

    def box_index(axis: str, offset: float = 0) -> Column:
        coordinate = col(axis) - when(col("is_target"), offset).otherwise(0)
        return floor(coordinate / reach.box_side(axis))

    replicas = rows
    is_probe_in_box = col("is_probe")
    for axis in AXES:
        last, first = (box_index(axis, offset) for offset in reach.offsets(axis))
        replicas = replicas.withColumn(f"box_{axis}", explode(sequence(first, last)))
        is_probe_in_box &= col(f"box_{axis}") == box_index(axis)

    # A hash collision between distant boxes only costs extra comparisons.
    box = xxhash64(*[f"box_{axis}" for axis in AXES])
    return replicas.withColumn("is_probe", is_probe_in_box).select(
        *rows.columns, box.alias("box")
    )


def find_skewed_boxes(rows: DataFrame) -> SkewedBoxes:
    """Find the boxes with more than ``BOX_ROWS`` rows."""
    skewed_boxes, metrics = materialize_with_metrics(
        rows.groupBy("box").count().filter(col("count") > BOX_ROWS),
        size=size_in_bytes(),
    )
    return SkewedBoxes(
        with_join_hint(skewed_boxes, metrics.size) if metrics.size else None
    )


def split_by_skew(
    rows: DataFrame, skewed_boxes: SkewedBoxes | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed boxes, partitioned by box, and those of any skewed boxes."""
    (skewed_boxes,) = skewed_boxes or find_skewed_boxes(rows)
    if skewed_boxes is None:
        return rows.repartition("box"), None
    non_skewed_rows = rows.join(skewed_boxes, "box", "anti").repartition("box")
    return non_skewed_rows, materialize(rows.join(skewed_boxes, "box", "semi"))


def around(targets: DataFrame, probes: DataFrame, reach: Reach) -> DataFrame:
    """Prefilter ``targets``, without shuffling them, to those that a few ``probes`` might reach."""
    join_keys = [f"near_{axis}" for axis in AXES]
    for key, (axis, coordinate) in zip(join_keys, _coordinates().items()):
        min_offset, max_offset = reach.offsets(axis)
        cell_size = max(-min_offset, max_offset, 1)
        first, last = (
            floor((coordinate + offset) / cell_size)
            for offset in (min_offset, max_offset)
        )
        probes = probes.withColumn(key, explode(sequence(first, last)))
        targets = targets.withColumn(key, floor(coordinate / cell_size))
    cells = materialize_lookup(probes.select(join_keys).distinct())
    return targets.join(cells, join_keys, "semi").drop(*join_keys)


def _coordinates() -> dict[str, Column]:
    point = geo.to_cartesian(col("latitude"), col("longitude"), geo.EARTH_RADIUS_M)
    return point | {"t": epoch_micros(col("event_time"))}
