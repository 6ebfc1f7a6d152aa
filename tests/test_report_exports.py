"""Tests for loading and merging CSV exports, using synthetic lines, some deliberately malformed."""

from datetime import datetime

from beatwatch.jobs.reports import load_exports, merge_exports
from beatwatch.session import overriding
from beatwatch.sources import report_csv
from tests.builders import CSV_HEADER, make_export_lines, frame, report, reports
from tests.compare import assert_same_rows, sorted_rows

EXPECTED_RECORDS_BY_LINE = {
    "1,2024-02-29 23:59:59,,Alder,THEFT,,": (
        1,
        datetime(2024, 2, 29, 23, 59, 59),
        "Alder",
        None,
    ),
    '"2",2023-02-29 00:00:00,,"A, ""B""",,,"NA"': (2, None, 'A, "B"', None),
    "003,2024-01-01,, É ,,,null ": (3, None, " É ", "null "),
    '4,,,"ends in \\",,,\\n': (4, None, "ends in \\", "\\n"),
    f"5,NaN,None,N/A,,,{'x' * 50_000}": (5, None, None, "x" * 50_000),
}
REJECTED_LINES = [
    CSV_HEADER,
    " ",
    "1,,,,,",
    "1,,,,,,,",
    ",,,,,,",
    "-1,,,,,,",
    f"{'9' * 19},,,,,,",
    '1,,,"Alder,,,',
    '1,,,"Al"der,,,',
]


def make_csv_lines_df(spark, **files):
    rows = [
        row for name, lines in files.items() for row in make_export_lines(name, lines)
    ]
    return frame(spark, "report_csv_lines", rows)


def test_every_non_empty_line_is_loaded_or_rejected(spark, tmp_path):
    store = load_exports(
        make_csv_lines_df(
            spark, a=[*EXPECTED_RECORDS_BY_LINE, "", None, *REJECTED_LINES]
        ),
        str(tmp_path),
    )
    loaded_df = store.latest("reports").select(
        "report_id", "date_reported", "city", "remarks"
    )
    assert sorted_rows(loaded_df) == list(EXPECTED_RECORDS_BY_LINE.values())
    rejected = store.latest("rejected").orderBy("line_no").collect()
    assert [(row.file_name, row.line_text) for row in rejected] == [
        ("a", line) for line in REJECTED_LINES
    ]


def test_load_exports_is_idempotent(spark, tmp_path):
    exports_df = make_csv_lines_df(
        spark, a=EXPECTED_RECORDS_BY_LINE, b=EXPECTED_RECORDS_BY_LINE
    )
    first_load = load_exports(exports_df, str(tmp_path)).latest("reports").toArrow()
    assert first_load.num_rows == 2 * len(EXPECTED_RECORDS_BY_LINE)
    assert_same_rows(
        load_exports(exports_df, str(tmp_path)).latest("reports"), first_load
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {i}" for i in range(1, 2001)],
        "b.csv": ["first", "", "third"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = report_csv.read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, *line)
        for name in lines_by_file
        for line in enumerate(lines_by_file[name], start=1)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_upsert_replaces_all_rows_for_report_id_with_latest_record(spark, tmp_path):
    existing_df = reports(
        spark, [report(1), report(1, city="Elm"), report(2), report(2)]
    )
    exports_df = make_csv_lines_df(
        spark, b=["1,,,Early,,,", "1,,,,,,"], a=["3,,,New,,,", "", "1,,,Old,,,"]
    )

    merged_df = merge_exports(exports_df, str(tmp_path), existing_df)
    assert sorted_rows(merged_df.select("report_id", "city", "outcome")) == [
        (1, None, "replaced"),
        (2, "Alder", "kept"),
        (2, "Alder", "kept"),
        (3, "New", "inserted"),
    ]
    rerun_df = merge_exports(exports_df, str(tmp_path), existing_df.limit(0))
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))
