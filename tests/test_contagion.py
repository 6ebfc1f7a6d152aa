"""Tests for the contagion model on synthetic event histories with known ground truth."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwatch.models import contagion
from tests.builders import make_event, events, read_rows
from tests.plain import heat_cell, read_geolocated_events

FOUR_WEEKS = 28 * 86_400


def history(offspring: float, delays: tuple[int, int] = (60, 540)) -> list[dict]:
    """Simulate a self-exciting process with a constant background rate in 100 blocks.

    Each event triggers an average of ``offspring`` events in the same block, with lags in
    seconds drawn uniformly from the ``delays`` range.
    """
    rng = np.random.default_rng(6)
    blocks = rng.integers(0, 100, 3000)
    seconds = rng.uniform(0, FOUR_WEEKS, 3000)
    occurrences = []
    while len(blocks):
        occurrences += zip(blocks, seconds)
        child_counts = rng.poisson(offspring, len(blocks))
        blocks = np.repeat(blocks, child_counts)
        seconds = np.repeat(seconds, child_counts) + rng.uniform(*delays, len(blocks))
    return [
        make_event(
            event_id,
            int(second) - 43_200,
            latitude=10.001 + block // 10 * 0.002,
            longitude=20.001 + block % 10 * 0.002,
        )
        for event_id, (block, second) in enumerate(occurrences)
        if second < FOUR_WEEKS
    ]


@pytest.mark.parametrize(
    ("offspring", "delays", "band"),
    [(0.0, (60, 540), (60, 600)), (0.4, (60, 540), (60, 600)), (0.4, (1, 59), (0, 60))],
)
def test_fit_recovers_branching_ratio(spark, offspring, delays, band):
    model = contagion.fit(events(spark, history(offspring, delays)))
    assert model.offspring()[contagion.LagBand(False, *band)] == pytest.approx(
        offspring, abs=0.03
    )
    triggered_fraction = (
        model.areas().agg(F.sum("triggered_events") / F.sum("event_count")).first()[0]
    )
    assert triggered_fraction == pytest.approx(offspring, abs=0.1)


def test_duplicate_events_do_not_trigger_each_other(spark):
    originals = history(0.0)
    duplicates = [row | {"event_id": -1 - row["event_id"]} for row in originals]
    model = contagion.fit(events(spark, originals + duplicates))
    assert model.offspring()[contagion.LagBand(False, 0, 60)] < 0.01


def test_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        contagion.fit(events(spark, history(0.4)), max_iterations=2)


def test_all_events_in_archive_date_range_are_attributed(runner, tables):
    received_dates = [
        row["received_at"].date() for row in read_rows(tables, "incident_events")
    ]
    min_date = min(received_dates)
    max_date = max(received_dates)
    timestamped_rows = [
        row for row in read_geolocated_events(tables) if row["event_time"]
    ]
    expected_counts = Counter(
        heat_cell(row)
        for row in timestamped_rows
        if min_date <= row["event_time"].date() <= max_date
    )

    areas = runner.rows("near_repeat_contagion_model", tables)
    fitted_counts, misdated_counts = (
        Counter({(row["cell_y"], row["cell_x"]): row[column] for row in areas})
        for column in ("event_count", "misdated_events")
    )
    assert fitted_counts == expected_counts
    assert fitted_counts + misdated_counts == Counter(map(heat_cell, timestamped_rows))
    for row in areas:
        attributed_counts = row["background_events"], row["triggered_events"]
        assert min(attributed_counts) >= 0 and sum(attributed_counts) == pytest.approx(
            row["event_count"]
        )
        assert 0 < row["branching_ratio"] < 1
