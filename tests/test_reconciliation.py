"""Tests for reconciling synthetic reports with their published events."""

import random
from itertools import product

from pyspark.sql.functions import explode, lit, sequence, unhex

from beatwatch.operators.quality import reconcile
from tests.builders import time_at, make_event, events, report, reports
from tests.shuffles import measure_shuffle_writes

DETAIL_COLUMNS = ("city", "crime_description", "weapon_used")


def make_details(*values):
    return dict(zip(DETAIL_COLUMNS, values))


def test_details_use_fewer_shuffle_bytes_than_separate_columns(spark):
    rng = random.Random(9)
    column_values = [
        [
            "Alder",
            "Birchwood",
            "Cedar Falls",
            "Elm",
            "Lower Hazelmere",
            "Rowan on the Water",
        ],
        ["THEFT", "ARSON", "SHOP BREAK-IN", "BURGLARY", "DANGEROUS DRIVING"],
        ["Knife", "Firearm", "Blunt object", "Bare hands", None],
    ]
    populated_details = [
        make_details(*map(rng.choice, column_values)) for _ in range(10_000)
    ]
    null_details = [make_details(None, None, None)] * len(populated_details)

    def measure_shuffle_bytes(query, detail_rows):
        events_df = events(
            spark,
            [
                make_event(i, report_id=i, **details)
                for i, details in enumerate(detail_rows)
            ],
        )
        return measure_shuffle_writes(spark, lambda: query(events_df))[1]

    def measure_detail_bytes(query):
        return measure_shuffle_bytes(query, populated_details) - measure_shuffle_bytes(
            query, null_details
        )

    baseline_bytes = measure_detail_bytes(
        lambda df: df.groupBy("report_id", *DETAIL_COLUMNS).count()
    )
    assert (
        measure_detail_bytes(lambda df: reconcile(reports(spark, []), df))
        < 0.8 * baseline_bytes
    )


def test_details_require_exact_match(spark):
    values = [
        None,
        "",
        " ",
        "a",
        "A",
        ":",
        "a:",
        ":a",
        "-1",
        "1:a",
        "\u00e9",
        "e\u0301",
    ]
    variants = [make_details(*combination) for combination in product(values, repeat=3)]
    reports_df = reports(
        spark, [report(i, **details) for i, details in enumerate(variants)]
    )
    all_report_ids = explode(sequence(lit(0), lit(len(variants) - 1)))
    events_df = events(
        spark, [make_event(i, **details) for i, details in enumerate(variants)]
    )
    actual_df = reconcile(reports_df, events_df.withColumn("report_id", all_report_ids))
    assert [row.mismatched_events for row in actual_df.collect()] == [
        len(variants) - 1
    ] * len(variants)


def test_invalid_utf8_is_compared_bytewise(spark):
    # These city names are deliberately invalid UTF-8.
    city = unhex("city").cast("string")
    reports_df = reports(spark, [report(1, city="FF")])
    events_df = events(
        spark,
        [make_event(1, report_id=1, city="FF"), make_event(2, report_id=1, city="FE")],
    )
    (actual,) = reconcile(
        reports_df.withColumn("city", city), events_df.withColumn("city", city)
    ).collect()
    assert actual.mismatched_events == 1


def test_handles_duplicates_and_nulls(spark):
    report_rows = [report(1), report(1), report(1, city=None), report(2), report(None)]
    event_rows = [
        make_event(1, 5, report_id=1),
        make_event(1, 5, report_id=1),
        make_event(2, 3, report_id=1, city=None, source_id=None),
        make_event(3, 9, report_id=1, city="", source_id=""),
        make_event(4, 7, report_id=3),
        make_event(5, 0, report_id=None),
    ]
    assert set(
        reconcile(reports(spark, report_rows), events(spark, event_rows)).collect()
    ) == {
        (1, "sent", 3, 4, 2, 1, time_at(3)),
        (2, "never_sent", 1, 0, 0, 0, None),
        (3, "orphan", 0, 1, 1, 1, time_at(7)),
        (None, "never_sent", 1, 0, 0, 0, None),
    }
    assert reconcile(reports(spark, []), events(spark, [])).collect() == []


def test_skewed_report_id_is_aggregated_before_shuffle(spark):
    event_rows = [
        make_event(i, i, report_id=1, source_id=f"CCTV_{i % 3}") for i in range(5000)
    ]
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: reconcile(reports(spark, [report(1)]), events(spark, event_rows))
    )
    assert shuffle_records < 0.1 * len(event_rows)
