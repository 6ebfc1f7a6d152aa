"""Optimizations for dense boxes, based on the grid method for DBSCAN by Gan and Tao (2015).

A grain is a grid cell small enough that all its points are within range of each other. A box has
fewer than a million grains, regardless of its row count.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, min_by

from beatwatch.operators.chunks import map_groups
from beatwatch.operators.joins import materialize_lookup
from beatwatch.operators.proximity.compare import chain_roots
from beatwatch.operators.proximity.reach import AXES, Reach

_GRAIN_KEYS = ["box", *(f"grain_{axis}" for axis in AXES)]


def resolve_probes_by_grain(
    boxed_df: DataFrame, reach: Reach, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Resolve the probes whose own grain satisfies the aggregate ``condition``.

    Return the resolved probes, and all input rows with ``is_probe`` cleared for those probes.
    """
    keyed_df = _with_grain_keys(boxed_df, reach)
    resolved_grains = materialize_lookup(
        keyed_df.groupBy(_GRAIN_KEYS).agg(condition.alias("sure")).filter("sure")
    )
    flagged_df = keyed_df.join(resolved_grains, _GRAIN_KEYS, "left")
    is_probe = col("is_probe")
    updated_df = flagged_df.withColumn("is_probe", is_probe & isnull("sure"))
    return flagged_df.filter(is_probe & col("sure")), updated_df.select(
        *boxed_df.columns
    )


def with_coarse_components(boxed_df: DataFrame, reach: Reach) -> DataFrame:
    """Assign a common ``root`` to connected grains, using one representative point per grain."""

    def find_roots(table: pa.Table) -> pa.Table:
        return table.select(_GRAIN_KEYS).append_column(
            "root", chain_roots(table, reach)
        )

    keyed_df = _with_grain_keys(boxed_df, reach)
    representatives = keyed_df.groupBy(_GRAIN_KEYS).agg(
        F.min("root").alias("root"),
        *[min_by(axis, "root").alias(axis) for axis in AXES],
        *[lit(True).alias(role) for role in ("is_probe", "is_target")],
    )
    schema = representatives.select(*_GRAIN_KEYS, "root").schema
    roots = map_groups(representatives.repartition("box"), "box", find_roots, schema)
    return (
        keyed_df.drop("root")
        .join(materialize_lookup(roots), _GRAIN_KEYS)
        .select(*boxed_df.columns)
    )


def _with_grain_keys(boxed_df: DataFrame, reach: Reach) -> DataFrame:
    return boxed_df.withColumns(
        {f"grain_{axis}": floor(col(axis) / reach.grain_side(axis)) for axis in AXES}
    )
