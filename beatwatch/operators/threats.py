"""Threat levels derived from incident counts per city and event-time window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_add,
    window,
)

from beatwatch.functions.incidents import CRITICAL_THRESHOLD, is_armed, threat_level
from beatwatch.functions.text import normalize_text
from beatwatch.operators.joins import materialize_lookup
from beatwatch.scratch import materialize

ALERT_WINDOW = "1 minute"


def window_counts(
    events: DataFrame,
    *aggregates: Column,
    length: str = ALERT_WINDOW,
    slide: str | None = None,
) -> DataFrame:
    """Compute ``crime_count`` and extra aggregates per city and window, in batch or streaming.

    Events with a null ``event_time`` are excluded. Null cities form their own group.
    """
    counts = events.groupBy(window("event_time", length, slide), "city").agg(
        count("*").alias("crime_count"), *aggregates
    )
    bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return counts.select(*bounds, *counts.columns[1:])


def threat_levels(
    events: DataFrame, length: str = ALERT_WINDOW, threshold: int = CRITICAL_THRESHOLD
) -> DataFrame:
    """Compute the counts and threat level for each city and non-empty window."""
    counts = window_counts(
        events, count_if(is_armed()).alias("armed_count"), length=length
    )
    return counts.withColumn("threat_level", threat_level(threshold))


def dense_threat_grid(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Build a zero-filled threat grid by city and minute for every hour that has an event.

    The grid has 60 rows per hour and city in ``centres``, regardless of event volume. The small
    set of minutes is repartitioned across all cores before the cross join with the cities.
    """
    counts = materialize(window_counts(events).drop("window_end"))
    minute_offset = explode(sequence(lit(0), lit(59))).alias("minute")
    hours = counts.select(
        window("window_start", "1 hour").start.alias("hour")
    ).distinct()
    grid = (
        hours.select("hour", minute_offset)
        .repartition(
            events.sparkSession.sparkContext.defaultParallelism, "hour", "minute"
        )
        .crossJoin(materialize_lookup(centres.select("city")))
        .select(timestamp_add("MINUTE", "minute", "hour").alias("window_start"), "city")
    )
    return (
        grid.join(counts, ["window_start", "city"], "left")
        .fillna(0, "crime_count")
        .withColumn("threat_level", threat_level())
    )


def canonical_names(centres: DataFrame) -> DataFrame:
    """Map each ``folded_name`` to ``canonical``, the name that sorts first at its coordinates."""
    first_alias = F.min("city").over(Window.partitionBy("latitude", "longitude"))
    return (
        centres.select(
            normalize_text(col("city")).alias("folded_name"),
            first_alias.alias("canonical"),
        )
        .groupBy("folded_name")
        .agg(F.min("canonical").alias("canonical"))
    )


def alias_merged_levels(
    events: DataFrame, centres: DataFrame, threshold: int = CRITICAL_THRESHOLD
) -> DataFrame:
    """Compute threat levels with all spellings of a city counted together.

    ``hidden_alert`` flags the critical windows in which no single spelling is critical. Names are
    resolved after aggregation, once per window and spelling instead of once per event.
    """
    spelling_counts = window_counts(events).withColumn(
        "folded_name", normalize_text(col("city"))
    )
    merged = (
        spelling_counts.join(canonical_names(centres), "folded_name", "left")
        .groupBy("window_start", coalesce("canonical", "city").alias("city"))
        .agg(
            F.sum("crime_count").alias("crime_count"),
            count("*").alias("spellings"),
            F.max("crime_count").alias("largest_spelling"),
        )
    )
    is_hidden_alert = (col("crime_count") > threshold) & (
        col("largest_spelling") <= threshold
    )
    labels = {"threat_level": threat_level(threshold), "hidden_alert": is_hidden_alert}
    return merged.withColumns(labels).drop("largest_spelling")
