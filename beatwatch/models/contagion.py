"""A self-exciting (Hawkes) model that separates background from near-repeat incidents.

The intensity, or expected number of incidents per block and second, is::

    background(block) * seasonality(hour of day) + sum over k of strength(k) * lag_count(k)

where ``lag_count(k)`` counts the earlier incidents in the same or the eight adjacent blocks within
one lag band. The piecewise-constant kernel assumes no parametric decay. It is fitted by expectation
maximization (EM), following Marsan and Lengliné (2008) and Mohler et al. (2011).

Lag counts are computed once, as differences of running totals. Events are never joined pairwise,
and a block's history has at most nine rows per second. Events in the same second (the resolution
of the senders' clocks) cannot trigger each other, so resent duplicates never do.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

from beatwatch.functions import geo
from beatwatch.functions.clock import MICROS_PER_SECOND, epoch_micros, floor_div
from beatwatch.functions.incidents import has_location_and_time
from beatwatch.functions.sums import sum_where
from beatwatch.operators.joins import union_by_name, with_join_hint
from beatwatch.operators.trends import archive_days, dated_within
from beatwatch.scratch import materialize, materialize_with_metrics

SECONDS_PER_DAY = 86_400

# Upper bounds of the lag bands, in seconds: a minute, ten minutes, an hour, a day and a week.
LAG_EDGES = (60, 600, 3600, SECONDS_PER_DAY, 7 * SECONDS_PER_DAY)

_BLOCKS_PER_CELL = geo.BLOCK_CELLS_PER_DEGREE // geo.HEAT_CELLS_PER_DEGREE

# Row size of the per-block background table, used to choose the join hint.
_BLOCK_BYTES = 32

# Fixed-point scale: expected counts are summed as integers so that reruns match exactly.
_PARTS = 2**20


class LagBand(NamedTuple):
    """A lag interval of (``after``, ``until``] seconds, in either the same or adjacent blocks."""

    adjacent: bool
    after: int
    until: int

    @property
    def column(self) -> str:
        """The column name for this band."""
        return f"{'adjacent' if self.adjacent else 'same'}_{self.until}"

    @property
    def blocks(self) -> int:
        """The number of blocks that an incident affects through this band."""
        return 8 if self.adjacent else 1


@dataclass(frozen=True)
class ContagionFit:
    """A fitted model: strength per band, background per block, and counts of misdated events."""

    strengths: dict[LagBand, float]
    blocks: DataFrame
    misdated: DataFrame
    seconds: int
    iterations: int

    def offspring(self) -> dict[LagBand, float]:
        """Return the expected number of incidents that one incident triggers in each band."""
        return {
            band: strength * band.blocks * (band.until - band.after)
            for band, strength in self.strengths.items()
        }

    def areas(self) -> DataFrame:
        """Return incident counts per heat cell, split into background and triggered events.

        ``misdated_events`` were excluded from the fit and are not part of ``event_count``.
        ``branching_ratio``, the sum of all :meth:`offspring`, is the same on every row.
        """
        events = F.sum("events")
        background = F.sum("background") / _PARTS
        cell = {
            name: floor_div(col(name), _BLOCKS_PER_CELL).cast("int")
            for name in geo.CELL_COLUMNS
        }
        return (
            union_by_name(self.blocks, self.misdated)
            .fillna(0)
            .withColumns(cell)
            .groupBy(*geo.CELL_COLUMNS)
            .agg(
                events.alias("event_count"),
                background.alias("background_events"),
                (events - background).alias("triggered_events"),
                (1 - try_divide(background, events)).alias("triggered_share"),
                (background * SECONDS_PER_DAY / self.seconds).alias(
                    "background_per_day"
                ),
                lit(sum(self.offspring().values())).alias("branching_ratio"),
                F.sum("misdated_events").alias("misdated_events"),
            )
        )


def fit(
    events: DataFrame,
    lag_edges: Sequence[int] = LAG_EDGES,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> ContagionFit:
    """Fit the model to the geolocated events within the archive's date range.

    Events outside that range come from faulty clocks and have no usable timing, so they are only
    counted. The fit converges when no band's attributed count changes by more than ``tolerance``
    times the total event count. Raises ``RuntimeError`` if that takes over ``max_iterations``.
    """
    lags = list(pairwise((0, *lag_edges)))
    bands = [LagBand(adjacent, *lag) for adjacent in (False, True) for lag in lags]
    days = archive_days(events)
    period = range(days.start * SECONDS_PER_DAY, days.stop * SECONDS_PER_DAY)
    counts, totals = materialize_with_metrics(
        _count_per_block_second(events, days),
        per_hour=array(
            *[sum_where(_hour_of_day() == hour, "events") for hour in range(24)]
        ),
        exposures=array(*[_exposure(band, period) for band in bands]),
    )
    total = sum(totals.per_hour)
    seasonality = [24 * count / max(total, 1) for count in totals.per_hour]
    features = materialize(
        _build_intensity_features(counts.dropna(subset="second"), bands, seasonality)
    )
    misdated = counts.filter(isnull("second")).withColumnRenamed(
        "events", "misdated_events"
    )

    # Initialize EM with half of the events as background and the rest split evenly across bands.
    attributed = [total / 2 / len(bands)] * len(bands)
    estimates = features.withColumn("background", col("block_events") * (_PARTS // 2))
    for iteration in range(1, max_iterations + 1):
        strengths = {
            band: count / (exposure or 1)
            for band, count, exposure in zip(bands, attributed, totals.exposures)
        }
        blocks, metrics = materialize_with_metrics(
            _attribute_events(estimates, strengths, len(period)),
            blocks=F.count("*"),
            parts=array(*[F.sum(band.column) for band in bands]),
        )
        previous, attributed = attributed, [
            (scaled_count or 0) / _PARTS for scaled_count in metrics.parts
        ]
        if all(
            abs(new - old) <= tolerance * total
            for new, old in zip(attributed, previous)
        ):
            return ContagionFit(strengths, blocks, misdated, len(period), iteration)
        backgrounds = blocks.select(*geo.CELL_COLUMNS, "background")
        estimates = features.join(
            with_join_hint(backgrounds, metrics.blocks * _BLOCK_BYTES),
            list(geo.CELL_COLUMNS),
        )
    raise RuntimeError(
        f"the contagion model did not settle in {max_iterations} iterations"
    )


def _count_per_block_second(events: DataFrame, days: range) -> DataFrame:
    """Count events per block and ``second``, which is null for events outside ``days``."""

    # Index blocks relative to their heat cell, so that rounding cannot put one in another cell.
    def block_index(axis: str) -> Column:
        cell_coord = col(axis) * geo.HEAT_CELLS_PER_DEGREE
        offset = floor((cell_coord - floor(cell_coord)) * _BLOCKS_PER_CELL)
        return floor(cell_coord) * _BLOCKS_PER_CELL + least(
            offset, lit(_BLOCKS_PER_CELL - 1)
        )

    second = floor_div(epoch_micros(col("event_time")), MICROS_PER_SECOND)
    return (
        events.filter(has_location_and_time())
        .withColumns(
            {"cell_y": block_index("latitude"), "cell_x": block_index("longitude")}
        )
        .groupBy(*geo.CELL_COLUMNS, when(dated_within(days), second).alias("second"))
        .agg(F.count("*").alias("events"))
    )


def _hour_of_day() -> Column:
    return floor(pmod("second", lit(SECONDS_PER_DAY)) / 3600).cast("int")


def _exposure(band: LagBand, period: range) -> Column:
    """Sum the block-seconds in which events could trigger others through ``band``."""
    max_lag = least(coalesce(period[-1] - col("second"), lit(0)), lit(band.until))
    block_seconds = greatest(max_lag - band.after, lit(0)) * band.blocks
    return F.sum(col("events").cast("decimal(14,0)") * block_seconds).cast("double")


def _build_intensity_features(
    counts: DataFrame, bands: list[LagBand], seasonality: list[float]
) -> DataFrame:
    """Compute hourly seasonality (``rhythm``) and lag counts per block and second with events."""
    is_same_block = (col("dy") == 0) & (col("dx") == 0)
    neighbourhood_counts = counts.select("*", geo.explode_neighbour_offsets()).select(
        *geo.neighbour_cell(),
        "second",
        when(is_same_block, col("events")).alias("events"),
        when(~is_same_block, col("events")).alias("next_door"),
    )
    block_window = Window.partitionBy(*geo.CELL_COLUMNS).orderBy("second")

    def count_older_than(seconds: int, band: LagBand) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        return coalesce(
            F.sum("next_door" if band.adjacent else "events").over(frame), lit(0)
        )

    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return neighbourhood_counts.select(
        *geo.CELL_COLUMNS,
        "events",
        F.sum("events").over(full_frame).alias("block_events"),
        lit(seasonality)[_hour_of_day()].alias("rhythm"),
        *[
            (
                count_older_than(band.after, band) - count_older_than(band.until, band)
            ).alias(band.column)
            for band in bands
        ],
    ).filter(col("events").isNotNull())


def _attribute_events(
    features: DataFrame, strengths: dict[LagBand, float], seconds: int
) -> DataFrame:
    """Attribute each block's events to ``background`` and the bands in proportion to their rates."""
    rates = {
        band.column: strength * col(band.column) for band, strength in strengths.items()
    }
    rates["background"] = (col("background") + 1) / _PARTS / seconds * col("rhythm")
    scale_factor = col("events") * _PARTS / sum(map(col, rates))
    expected_counts = [
        F.sum(rint(col(component) * col("parts_per_rate")).cast("bigint")).alias(
            component
        )
        for component in rates
    ]
    return (
        features.withColumns(rates)
        .withColumn("parts_per_rate", scale_factor)
        .groupBy(*geo.CELL_COLUMNS)
        .agg(F.sum("events").alias("events"), *expected_counts)
    )
