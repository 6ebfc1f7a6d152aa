"""Split skewed boxes so that each task and each join key gets a bounded share of their rows.

Targets with identical coordinates are merged, then sorted along a Z-order curve and grouped into
runs, so each run is spatially compact. Probes are compared with the extents of progressively
smaller sections of the curve. Sections out of range are pruned, sections fully in range use their
pre-aggregated summary, and only the runs on the boundary of a probe's range are compared row by row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from beatwatch.functions.clock import floor_div
from beatwatch.operators.joins import (
    materialize_lookup,
    size_in_bytes,
    union_by_name,
    with_join_hint,
)
from beatwatch.operators.proximity import boxes
from beatwatch.operators.proximity.reach import AXES, SPATIAL_AXES, Reach
from beatwatch.scratch import materialize, materialize_with_metrics

MergeFunctions = Mapping[str, Callable[[str], Column]]

# Each section has up to 2 ** SECTION_BITS child sections.
SECTION_BITS = 6

_CURVE_BITS = 15

# Maximum partition count for salted boxes, as a multiple of spark.sql.shuffle.partitions.
_MORE_TASKS = 8

# Columns whose min and max are tracked for each section.
_SPANNED = (*AXES, "label")


def merge_aggregates(merges: MergeFunctions) -> list[Column]:
    """Return an aggregate expression for each target measure, aliased to the measure's name."""
    return [merge(name).alias(name) for name, merge in merges.items()]


def split(
    box_rows: DataFrame,
    reach: Reach,
    keep: Sequence[str],
    merges: MergeFunctions,
    label: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows left to compare, in smaller boxes, and the partial results from summaries.

    ``merges`` maps each target measure to its aggregate function. A probe that is not also a
    target may have no matches, so it also gets a result row with null measures. If ``label`` is
    set, a probe skips sections containing only its own label and descends into those with mixed
    labels. A label that is not a measure is used as a grouping and sort key, so targets are
    merged and ordered separately for each value.
    """
    label_col = col(label) if label else lit(None).cast("bigint")
    group_keys = [label] if label and label not in merges else []
    targets = _assign_runs(box_rows.filter("is_target"), reach, merges, group_keys)
    runs = (
        targets.withColumn("label", label_col)
        .withColumns(
            {
                f"{bound}_{name}": col(name)
                for bound in ("low", "high")
                for name in _SPANNED
            }
        )
        .groupBy("box", "run")
        .agg(*_extent_aggregates(), *merge_aggregates(merges))
    )
    run_index = (
        row_number().over(Window.partitionBy("box").orderBy("run")).cast("bigint") - 1
    )
    runs, metrics = materialize_with_metrics(
        runs.withColumn("place", run_index), last=F.max("place")
    )

    has_single_label = col("low_label").eqNullSafe(col("high_label"))
    has_only_probe_label = coalesce(
        has_single_label & (label_col == col("low_label")), lit(False)
    )
    is_candidate = _intersects_extent(reach) & ~has_only_probe_label
    can_use_summary = _covers_extent(reach) & has_single_label

    probes = box_rows.filter("is_probe").withColumns(
        {"is_target": lit(False), "parent": lit(0)}
    )
    partial_results = [box_rows.filter(~col("is_target")).select(*keep)]
    for shift in reversed(range(0, (metrics.last or 1).bit_length(), SECTION_BITS)):
        sections = runs.groupBy(
            "box",
            shiftright("place", shift + SECTION_BITS).alias("parent"),
            shiftright("place", shift).alias("section"),
        ).agg(
            F.min("run").alias("run"),
            *_extent_aggregates(),
            struct(*merge_aggregates(merges)).alias("summary"),
        )
        candidates = probes.join(
            materialize_lookup(sections), ["box", "parent"]
        ).filter(is_candidate)
        partial_results.append(
            candidates.filter(can_use_summary).select(*keep, "summary.*")
        )
        unresolved = candidates.filter(~can_use_summary)
        probes = unresolved.select(*box_rows.columns, col("section").alias("parent"))
    return _salt_probes(
        unresolved.select(*box_rows.columns, "run"), targets, keep
    ), union_by_name(*partial_results)


def _assign_runs(
    targets: DataFrame, reach: Reach, merges: MergeFunctions, group_keys: Sequence[str]
) -> DataFrame:
    """Merge duplicate targets and assign each a ``run`` number along the Z-order curve."""
    # The curve spans two box widths to leave room for the targets surrounding a box.
    steps_per_box = 2 ** (_CURVE_BITS - 1)
    grid_coords = {
        f"{axis}_step": floor(col(axis) / reach.box_side(axis) * steps_per_box)
        for axis in AXES
    }
    interleaved_bits = " + ".join(
        f"shiftleft({coord_name} & {2**bit}, {bit * (len(AXES) - 1) + axis_index})"
        for bit in range(_CURVE_BITS)
        for axis_index, coord_name in enumerate(grid_coords)
    )
    return materialize(
        targets.groupBy("box", *group_keys, *AXES)
        .agg(*merge_aggregates(merges))
        .withColumns(grid_coords)
        .select(
            "box", *group_keys, expr(interleaved_bits).alias("curve"), *AXES, *merges
        )
        .orderBy("box", *group_keys, "curve", *AXES)
        .withColumn("run", monotonically_increasing_id())
        .select(
            "box",
            *group_keys,
            floor_div(col("run"), boxes.BOX_ROWS).alias("run"),
            *AXES,
            *merges,
        )
    )


def _salt_probes(
    probes: DataFrame, targets: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Salt each run's probes into new boxes and replicate the run's targets to each of them.

    These boxes are far more expensive to process than their size suggests, so Spark must not
    coalesce their partitions by size.
    """
    run_keys = ["box", "run"]
    num_salts = ceil(count("*") / boxes.BOX_ROWS).alias("n")
    salt_counts, metrics = materialize_with_metrics(
        probes.groupBy(*run_keys).agg(num_salts), size=size_in_bytes(), boxes=F.sum("n")
    )
    salt_counts = with_join_hint(salt_counts, metrics.size)
    salted_probes = probes.join(salt_counts, run_keys).withColumn(
        "salt", pmod(xxhash64(*keep), "n")
    )
    replicated_targets = (
        targets.join(salt_counts, run_keys)
        .withColumn("salt", explode(sequence(lit(0), col("n") - 1)))
        .withColumns({"is_probe": lit(False), "is_target": lit(True)})
    )
    shuffle_partitions = int(
        probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        union_by_name(salted_probes, replicated_targets)
        .withColumn("box", xxhash64(*run_keys, "salt"))
        .drop("run", "n", "salt")
        .repartition(min(metrics.boxes or 1, _MORE_TASKS * shuffle_partitions), "box")
    )


def _extent_aggregates() -> list[Column]:
    lower_bounds = [F.min(f"low_{name}").alias(f"low_{name}") for name in _SPANNED]
    return lower_bounds + [
        F.max(f"high_{name}").alias(f"high_{name}") for name in _SPANNED
    ]


def _offsets_to_edges(axis: str) -> tuple[Column, Column]:
    """Return the signed offsets from the probe to the section's lower and upper bounds."""
    return col(f"low_{axis}") - col(axis), col(f"high_{axis}") - col(axis)


def _is_within_reach(
    reach: Reach, distances: list[Column], first: Column, last: Column
) -> Column:
    earliest, latest = reach.offsets("t")
    squared_distance = sum(distance * distance for distance in distances)
    return (first >= earliest) & (last <= latest) & (squared_distance <= reach.chord**2)


def _intersects_extent(reach: Reach) -> Column:
    """Check whether any part of the section's extent is within the probe's range."""
    min_distances = [
        greatest(low, -high, lit(0.0))
        for low, high in map(_offsets_to_edges, SPATIAL_AXES)
    ]
    return _is_within_reach(reach, min_distances, *reversed(_offsets_to_edges("t")))


def _covers_extent(reach: Reach) -> Column:
    """Check whether the section's entire extent is within the probe's range."""
    max_distances = [
        greatest(-low, high) for low, high in map(_offsets_to_edges, SPATIAL_AXES)
    ]
    return _is_within_reach(reach, max_distances, *_offsets_to_edges("t"))
