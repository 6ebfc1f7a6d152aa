"""Generators for small test tables dominated by edge cases.

All names and texts are synthetic, and the malformed payloads and lines are intentional. The rows
are skewed towards one city, source, location and second, fall on cell and window boundaries, cover
the poles and the antimeridian, and span the North American spring-forward DST transition.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from beatwatch.schemas import TABLES
from tests.builders import CSV_HEADER, make_arrow_table, make_export_lines

DST_GAP_HOUR = datetime(2025, 3, 9, 2)
RESET_CLOCK_TIME = datetime(1969, 12, 31, 19)

# The last two names sort one way by code point and the other way in UTF-16.
CENTRES = {
    "Alder": (10.0, 20.0),
    "Alderton": (10.0, 20.0),
    "Birch Cross": (10.03, 20.04),
    "Côte d'If": (-33.9, -70.6),
    "Dateline": (-16.8, 179.99),
    "Polar": (89.97, 0.0),
    "Quiet": (48.0, 2.0),
    "Ur": (0.01, -0.01),
    "Ａki": (35.0, 139.0),
    "\U00020bb7ki": (35.0, 139.0),
}
CITIES = [
    *["Alder"] * 9,
    *sorted(CENTRES.keys() - {"Quiet"}),
    " alder ",
    "Aldr",
    "Elm",
    "",
    None,
]
SOURCES = [
    *["CCTV_1"] * 4,
    "POLICE_1",
    "POLICE_2",
    "SOS_1",
    "SOS_2",
    "DRONE_1",
    "SOS_POLICE_CCTV",
]
SOURCES += ["cctv_1", "TIP <b>", "", None]
CRIMES = [
    "THEFT",
    "THEFT",
    " theft ",
    "ARSON",
    "Fraude à l'œuf",
    'a "b", <c> & \\d',
    "",
    None,
]
WEAPONS = [
    "Firearm",
    "PENKNIFE",
    "Knife",
    "knife, firearm",
    "Explosives",
    "Knives",
    "",
    None,
]
EDGE_CASE_COORDINATES = [
    (None, 20.0),
    (10.0, None),
    (math.nan, 20.0),
    (10.0, math.inf),
    (0.0, 0.0),
    (-0.0, -0.0),
    (90.0, 180.0),
    (-90.0, -180.0),
    (85.0, 180.0),
    (90.5, 20.0),
    (20.01, 10.01),
    (-10.01, 20.01),
    (10.05, 19.95),
    (20.5937, 78.9629),
    (-16.8, 179.9999),
    (-16.8, -179.9999),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"hello",
    b"[1]",
    b"7",
    b"null",
    b"{}",
    b'{"City": "\xff"}',
]
INVALID_TIMESTAMPS = [
    "2025-02-30 02:00:00",
    "2025-03-09T02:00:00",
    "",
    1741485600,
    None,
    math.nan,
]
MALFORMED_CSV_LINES = [
    None,
    "",
    CSV_HEADER,
    "7,a,b",
    "7,,,,,,,",
    'x7,,,"Alder",,,',
    '7,,,"Alder,,,',
]


def generate_rows_by_table(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "city_centres": [
            {"city": city, "latitude": latitude, "longitude": longitude}
            for city, (latitude, longitude) in CENTRES.items()
        ],
        "incident_reports": _generate_reports(rng),
        "report_csv_lines": _generate_export_lines(rng),
        "topic_messages": _generate_messages(rng),
        "incident_events": _generate_events(rng),
    }


def make_null_rows() -> dict[str, list[dict]]:
    """Build rows in which every nullable column is null."""
    return {
        "city_centres": [{"city": "Alder", "latitude": 10.0, "longitude": 20.0}],
        "incident_reports": [{"report_id": 5}] * 2,
        "report_csv_lines": [
            {"file_name": "a.csv", "line_no": line_no} for line_no in (1, 2)
        ],
        "topic_messages": [
            {"log_partition": 0, "log_offset": 0, "log_time": DST_GAP_HOUR}
        ],
        "incident_events": [
            {"event_id": i, "received_at": DST_GAP_HOUR} for i in range(5)
        ],
    }


def write_tables(
    folder: Path, rows_by_table: dict[str, list[dict]], num_files: int = 3
) -> str:
    """Write each table round-robin to several files so that groups span partitions."""
    for name in TABLES:
        (folder / f"{name}.parquet").mkdir()
        for index in range(num_files):
            part = make_arrow_table(name, rows_by_table.get(name, [])[index::num_files])
            pq.write_table(part, folder / f"{name}.parquet" / f"{index}.parquet")
    return str(folder)


def _random_coordinates(
    rng: random.Random, city: str | None
) -> tuple[float | None, float | None]:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_COORDINATES)
    jitter = rng.choice([0, 0.002, 0.01, 0.05])
    centre = CENTRES.get(city, (20.5937, 78.9629))
    return tuple(degrees + rng.uniform(-jitter, jitter) for degrees in centre)


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        days_ago = rng.choice([0, 0, 7, rng.randrange(60), rng.randrange(60)])
        seconds = rng.choice([0, 60 * rng.randrange(-5, 70), rng.randrange(-300, 1500)])
        event_time = DST_GAP_HOUR + timedelta(
            -days_ago, seconds + rng.choice([0, 0, 0, 0.25])
        )
        lag = timedelta(seconds=rng.choice([0, 0, 0, -2, 0.5, 60, 61, 9000]))
        invalid_times = [
            None,
            RESET_CLOCK_TIME,
            event_time.replace(year=1),
            event_time.replace(year=2026),
        ]
        city = rng.choice(CITIES)
        latitude, longitude = _random_coordinates(rng, city)
        rows.append(
            {
                "received_at": event_time + lag,
                "event_time": (
                    event_time if rng.random() < 0.93 else rng.choice(invalid_times)
                ),
                "source_id": rng.choice(SOURCES),
                "city": city,
                "latitude": latitude,
                "longitude": longitude,
                "crime_description": rng.choice(CRIMES),
                "weapon_used": rng.choice(WEAPONS),
                "report_id": rng.choice([7, None, rng.randrange(-20, 400)]),
                "original_date": rng.choice(
                    ["2024-01-01 00:00:00", "line\nbreak", None]
                ),
            }
        )
    retry_delay = timedelta(seconds=5)
    rows += [
        row | {"received_at": row["received_at"] + retry_delay} for row in rows[:60]
    ] + rows[:20]
    ids = rng.sample(range(-100, 10_000), len(rows))
    return [row | {"event_id": event_id} for row, event_id in zip(rows, ids)]


def _generate_reports(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        occurred_at = DST_GAP_HOUR - timedelta(
            hours=rng.choice([0, rng.randrange(19_000)])
        )
        delay = timedelta(
            seconds=rng.choice([0, -0.5, 0.5, 3600, rng.randrange(10**7)])
        )
        ids = [7, rng.randrange(-20, 400), rng.randrange(10**12)]
        rows.append(
            {
                "report_id": rng.choice(ids),
                "date_reported": occurred_at + delay if rng.random() < 0.9 else None,
                "date_of_occurrence": occurred_at if rng.random() < 0.9 else None,
                "city": rng.choice([*CITIES, "NaN", '"NaN"']),
                "crime_description": rng.choice(CRIMES),
                "weapon_used": rng.choice(WEAPONS),
                "remarks": rng.choice([None, None, "tab\there", "long " * 4000]),
            }
        )
    return rows + rows[:30] + [row | {"remarks": "amended"} for row in rows[20:50]]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def random_field(*values: str | None) -> str:
        text = rng.choice(values) or rng.choice(
            ["", "NA", "N/A", "NaN", "None", "null"]
        )
        must_quote = '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    def random_line() -> str | None:
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_CSV_LINES)
        dates = [
            "2025-03-09 02:30:00",
            "2024-02-29 23:59:59",
            "2023-02-29 00:00:00",
            "soon",
            None,
        ]
        ids = ["7", "007", str(rng.randrange(600)), "9" * 18, "9" * 19]
        texts = [
            CITIES,
            CRIMES,
            WEAPONS,
            [None, " NA", "ends in \\", '""', "#1 ", "x" * 9000],
        ]
        return ",".join(random_field(*values) for values in [ids, dates, dates, *texts])

    line_counts = {"a.csv": 200, "b.csv": 0, "Ａ.csv": 40, "\U00020bb7.csv": 40}
    files = [
        make_export_lines(name, [random_line() for _ in range(n)])
        for name, n in line_counts.items()
    ]
    return [row for lines in files for row in lines]


def _random_payload(rng: random.Random, arrival_time: datetime) -> bytes | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_PAYLOADS)
    event_time = arrival_time - timedelta(
        seconds=rng.choice([0, 0, 0, 0, -70, 30, 60, 120, 4000])
    )
    event_time = event_time if rng.random() < 0.97 else RESET_CLOCK_TIME
    city = rng.choice(CITIES)
    latitude, longitude = _random_coordinates(rng, city)
    fields = {
        "timestamp": (
            f"{event_time:%F %T}"
            if rng.random() < 0.93
            else rng.choice(INVALID_TIMESTAMPS)
        ),
        "source_id": rng.choice([*SOURCES, math.nan, 12]),
        "City": (
            city if rng.random() < 0.9 else rng.choice([math.nan, "NaN", '"NaN"', True])
        ),
        "latitude": (
            latitude if rng.random() < 0.9 else rng.choice(["10.0", 10, [1], False])
        ),
        "longitude": None if longitude == math.inf else longitude,
        "Crime Description": rng.choice([*CRIMES, {"code": 1}]),
        "Weapon Used": rng.choice([*WEAPONS, math.nan]),
        "Report Id": rng.choice([7, 2**53 + 1, 7.0, 7.5, "7", math.nan]),
        "extra": {"City": "Nested", "timestamp": "2025-03-09 02:00:00"},
    }
    sampled_fields = rng.sample(list(fields.items()), rng.choice([8, 9, 9, 9]))
    text = json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [*[text] * 30, f" {text}\n", text[:-1], f"{text} x", text * 2]
    ).encode()


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(1200):
        minute = rng.choice(
            [-61, -60, -2, -1, 0, 0, 0, 1, 14, 15, 16, 46, 59, 60, 61, 125]
        )
        seconds = rng.choice([0, 5 * rng.randrange(12), rng.randrange(60_000) / 1000])
        arrival_time = DST_GAP_HOUR + timedelta(minutes=minute, seconds=seconds)
        is_duplicate = rows and rng.random() < 0.05
        rows.append(
            {
                "log_partition": rng.choice([0, 0, 0, 1, 5, -1]),
                "log_offset": index + rng.choice([2**18 - 600, 2**40 - 600]),
                "log_time": (
                    max(arrival_time, rows[-1]["log_time"])
                    if is_duplicate
                    else arrival_time
                ),
                "payload": (
                    rows[-1]["payload"]
                    if is_duplicate
                    else _random_payload(rng, arrival_time)
                ),
            }
        )
    return rows
