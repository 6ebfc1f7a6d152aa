"""Evaluate forecasts against the holdout week."""

from collections import Counter

import pytest

from beatwatch.models import forecasts
from beatwatch.operators.trends import days_before, last_archive_day
from beatwatch.sources.tables import read_centres, read_events
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.plain import group_rows, heat_cell, read_city_centres, read_geolocated_events


@pytest.fixture(scope="module")
def large_tables(data_root):
    """Only the largest sample has enough holdout events to distinguish model skill from noise."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def last_day(large_tables):
    return max(
        row["received_at"] for row in read_rows(large_tables, "incident_events")
    ).date()


def with_age_in_days(rows, last_day):
    """Return (row, age in days) pairs for rows with a non-null event time."""
    return [
        (row, (last_day - row["event_time"].date()).days)
        for row in rows
        if row["event_time"]
    ]


def test_load_forecast_outperforms_seasonal_naive_baseline(
    runner, large_tables, last_day
):
    known_cities = read_city_centres(large_tables)
    events_with_age = with_age_in_days(
        read_rows(large_tables, "incident_events"), last_day
    )
    counts = Counter(
        (row["city"], age)
        for row, age in events_with_age
        if row["city"] in known_cities
    )
    rows = runner.rows("forecast_city_load", large_tables)
    predictions = {
        (row["city"], (last_day - row["forecast_date"]).days): row for row in rows
    }
    assert predictions.keys() == {
        (city, age) for city in known_cities for age in range(7)
    }
    assert all(row["actual_count"] == counts[key] for key, row in predictions.items())
    assert all(row["predicted_count"] >= 0 for row in rows)

    training_total = sum(count for (_, age), count in counts.items() if 7 <= age < 56)
    assert sum(row["predicted_count"] for row in rows) == pytest.approx(
        training_total / 7, rel=0.25
    )
    squared_error = sum(
        (row["predicted_count"] - counts[key]) ** 2 for key, row in predictions.items()
    )
    assert squared_error < sum(
        (counts[city, age + 7] - counts[city, age]) ** 2 for city, age in predictions
    )


def test_predicted_hotspots_reach_80_percent_of_baseline_hits(
    runner, large_tables, last_day
):
    events_by_city = group_rows(read_geolocated_events(large_tables), "city")
    predictions = group_rows(
        runner.rows("predict_next_week_hotspots", large_tables), "city"
    )
    model_hits = baseline_hits = 0
    for city in read_city_centres(large_tables):
        city_events = with_age_in_days(events_by_city.get(city, []), last_day)
        training_counts = Counter(
            heat_cell(row) for row, age in city_events if 7 <= age < 56
        )
        holdout_counts = Counter(
            heat_cell(row) for row, age in city_events if 0 <= age < 7
        )
        actual_counts = {
            (row["cell_y"], row["cell_x"]): row["actual_count"]
            for row in predictions.pop(city, [])
        }
        assert len(actual_counts) == min(5, len(training_counts))
        assert actual_counts == {cell: holdout_counts[cell] for cell in actual_counts}
        model_hits += sum(actual_counts.values())
        top_cells = sorted((-count, cell) for cell, count in training_counts.items())[
            :5
        ]
        baseline_hits += sum(holdout_counts[cell] for _, cell in top_cells)
    assert not predictions
    assert model_hits >= 0.8 * baseline_hits


@pytest.mark.parametrize(
    ("query", "model"),
    [
        ("forecast_city_load", forecasts.daily_load),
        ("predict_next_week_hotspots", forecasts.patrol_cells),
    ],
)
def test_holdout_week_does_not_leak_into_predictions(
    spark, runner, awkward_tables, query, model
):
    events_df = read_events(spark, awkward_tables)
    last_day = last_archive_day(events_df)
    without_holdout = model(
        events_df.filter(days_before(last_day) >= 7),
        read_centres(spark, awkward_tables),
        last_day,
    )
    with_holdout = runner.table(query, awkward_tables)
    assert_same_rows(
        without_holdout.drop("actual_count"), with_holdout.drop_columns("actual_count")
    )
