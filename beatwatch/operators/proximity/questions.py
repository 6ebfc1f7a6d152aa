"""Spatiotemporal neighbourhood queries, evaluated for every point.

Boxes that fit in one task are shuffled once and processed whole. Skewed boxes produce partial
results, which are then merged. The ``keep`` columns identify a probe and pass through to the output.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
)

from beatwatch.operators.chunks import map_groups
from beatwatch.operators.components import merge_overlapping_sets
from beatwatch.operators.joins import skew_aware_join, union_by_name
from beatwatch.operators.proximity import boxes, compare, crowds, grains
from beatwatch.operators.proximity.boxes import SkewedBoxes
from beatwatch.operators.proximity.reach import AXES, Reach
from beatwatch.scratch import materialize


def sums_within(
    points: DataFrame, reach: Reach, weight_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Sum the bigint ``weight_cols`` over each point's neighbours, including the point itself."""
    regular_df, skewed_df = boxes.split_by_skew(
        boxes.replicate_to_boxes(points, reach, [*keep, *weight_cols])
    )
    regular_sums = _neighbor_sums(regular_df, reach, weight_cols, keep)
    if skewed_df is None:
        return regular_sums

    # Deduplicate probes by coordinates to compute each sum once, then join the results back.
    point_cols = [*AXES, "probes"]
    distinct_points = skewed_df.groupBy("box", *AXES, "is_target").agg(
        count_if("is_probe").alias("probes"),
        bool_or("is_probe").alias("is_probe"),
        *[F.sum(name).alias(name) for name in weight_cols],
    )
    point_sums = _skewed_neighbor_sums(
        materialize(distinct_points), reach, weight_cols, point_cols
    )
    probes = skewed_df.filter("is_probe").select(*keep, *AXES)
    return union_by_name(
        regular_sums,
        skew_aware_join(probes, point_sums, AXES, "probes").drop(*point_cols),
    )


def find_crowds(points: DataFrame, reach: Reach) -> SkewedBoxes:
    """Find the skewed boxes, for reuse across queries on these points or a subset of them."""
    return boxes.find_skewed_boxes(boxes.replicate_to_boxes(points, reach, []))


def counts_within(
    points: DataFrame,
    reach: Reach,
    max_count: int,
    keep: Sequence[str],
    skewed_boxes: SkewedBoxes | None = None,
) -> DataFrame:
    """Count each point's ``neighbours``, including the point itself, capped at ``max_count``.

    Below the cap, ``nearby`` lists their IDs, taken from the first ``keep`` column (a bigint). It
    is null in skewed boxes, where targets are merged.
    """

    def process_box(table: pa.Table) -> pa.Table:
        counts, neighbor_indices = compare.find_neighbors_up_to(table, reach, max_count)
        list_sizes = np.where(counts < max_count, counts, 0)
        neighbor_ids = table[keep[0]].to_numpy()[
            neighbor_indices[np.arange(max_count) < list_sizes[:, None]]
        ]
        neighbor_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(list_sizes)).astype(np.int32), neighbor_ids
        )
        result = pa.table(
            [*table.select(keep).columns, counts, neighbor_lists], schema.names
        )
        return result.filter(table["is_probe"])

    points = points.withColumn("neighbours", lit(1).cast("bigint"))
    schema = points.select(*keep, "neighbours", array(keep[0]).alias("nearby")).schema
    regular_df, skewed_df = boxes.split_by_skew(
        boxes.replicate_to_boxes(points, reach, [*keep, "neighbours"]), skewed_boxes
    )
    results = [map_groups(regular_df, "box", process_box, schema)]
    if skewed_df is not None:
        resolved_df, remaining_df = grains.resolve_probes_by_grain(
            skewed_df, reach, count("*") >= max_count
        )
        results += [
            resolved_df.select(*keep, lit(max_count).alias("neighbours")),
            _skewed_neighbor_sums(remaining_df, reach, ["neighbours"], keep),
        ]
    return union_by_name(*results).withColumn(
        "neighbours", least("neighbours", lit(max_count))
    )


def other_within(
    points: DataFrame, reach: Reach, kind_col: str, keep: Sequence[str]
) -> DataFrame:
    """Return ``has_other`` per point: whether any neighbour has a different numeric ``kind_col``."""

    def process_box(table: pa.Table) -> pa.Table:
        has_other = pa.array(
            compare.has_neighbor_of_other_kind(table, reach, table[kind_col].to_numpy())
        )
        return (
            table.select(keep)
            .append_column("has_other", has_other)
            .filter(table["is_probe"])
        )

    def run_query(boxed_df: DataFrame) -> DataFrame:
        return map_groups(
            boxed_df, "box", process_box, boxed_df.select(*keep, "has_other").schema
        )

    points = points.withColumn("has_other", lit(True))
    regular_df, skewed_df = boxes.split_by_skew(
        boxes.replicate_to_boxes(points, reach, [*keep, kind_col, "has_other"])
    )
    if skewed_df is None:
        return run_query(regular_df)
    resolved_df, remaining_df = grains.resolve_probes_by_grain(
        skewed_df, reach, F.min(kind_col) != F.max(kind_col)
    )
    salted_df, summary_results = crowds.split(
        remaining_df, reach, keep, {"has_other": F.max}, label=kind_col
    )
    default_results = remaining_df.filter("is_probe").select(
        *keep, lit(False).alias("has_other")
    )
    partial_results = union_by_name(
        run_query(salted_df), summary_results, default_results
    )
    merged = partial_results.groupBy(*keep).agg(F.max("has_other").alias("has_other"))
    return union_by_name(
        run_query(regular_df), resolved_df.select(*keep, "has_other"), merged
    )


def least_within(
    points: DataFrame, reach: Reach, value_col: str, keep: Sequence[str]
) -> DataFrame:
    """For each point with a null ``value_col``, return the minimum value in range, or null if none."""

    def process_box(table: pa.Table) -> pa.Table:
        min_values = table[value_col].take(compare.find_first_neighbor(table, reach))
        return (
            table.select(keep)
            .append_column(value_col, min_values)
            .filter(table["is_probe"])
        )

    def run_query(boxed_df: DataFrame) -> DataFrame:
        return map_groups(
            boxed_df,
            "box",
            process_box,
            points.select(*keep, value_col).schema,
            order=[value_col],
        )

    regular_df, skewed_df = boxes.split_by_skew(
        boxes.replicate_to_boxes(points, reach, [*keep, value_col], isnull(value_col))
    )
    if skewed_df is None:
        return run_query(regular_df)
    salted_df, summary_results = crowds.split(
        skewed_df, reach, keep, {value_col: F.min}
    )
    merged = (
        union_by_name(run_query(salted_df), summary_results)
        .groupBy(*keep)
        .agg(F.min(value_col).alias(value_col))
    )
    return union_by_name(run_query(regular_df), merged)


def chains_within(
    points: DataFrame, reach: Reach, key: str, skewed_boxes: SkewedBoxes | None = None
) -> DataFrame:
    """Return each point's bigint ``key`` and ``chain``, the minimum key in its connected component.

    Each task emits its local components, producing one row per point and task rather than one per
    pair of neighbours. Components that share a point are then merged.
    """
    if reach.seconds_before != reach.seconds_after:
        raise ValueError("chains need the same reach before and after a point")

    def process_box(table: pa.Table) -> pa.Table:
        members = pa.table(
            {"node": table["root"], "root": compare.chain_roots(table, reach)}
        )
        return members.group_by(members.column_names, use_threads=False).aggregate([])

    def run_query(boxed_df: DataFrame) -> DataFrame:
        return map_groups(
            boxed_df.drop("node"), "box", process_box, "node bigint, root bigint"
        )

    points = points.withColumns({"node": col(key), "root": col(key)})
    regular_df, skewed_df = boxes.split_by_skew(
        boxes.replicate_to_boxes(points, reach, ["node", "root"]), skewed_boxes
    )
    members = [run_query(regular_df)]
    if skewed_df is not None:
        skewed_df = grains.with_coarse_components(skewed_df, reach)
        salted_df, summary_results = crowds.split(
            skewed_df, reach, ["node"], {"root": F.min}, label="root"
        )
        members += [
            skewed_df.select("node", "root"),
            run_query(salted_df),
            summary_results,
        ]
    return merge_overlapping_sets(union_by_name(*members)).toDF(key, "chain")


def _neighbor_sums(
    boxed_df: DataFrame, reach: Reach, weight_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    def process_box(table: pa.Table) -> pa.Table:
        sums = compare.sum_neighbor_weights(
            table, reach, np.column_stack([table[name] for name in weight_cols])
        )
        result = pa.table([*table.select(keep).columns, *sums.T], [*keep, *weight_cols])
        return result.filter(table["is_probe"])

    return map_groups(
        boxed_df,
        "box",
        process_box,
        boxed_df.select(*keep, *weight_cols).schema,
        order=["t"],
    )


def _skewed_neighbor_sums(
    boxed_df: DataFrame, reach: Reach, weight_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    merges = dict.fromkeys(weight_cols, F.sum)
    salted_df, summary_results = crowds.split(boxed_df, reach, keep, merges)
    partial_results = union_by_name(
        _neighbor_sums(salted_df, reach, weight_cols, keep), summary_results
    )
    return partial_results.groupBy(*keep).agg(*crowds.merge_aggregates(merges))
