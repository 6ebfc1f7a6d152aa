"""Pure-Python reference logic for checking results that cannot be expressed in SQL."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from operator import itemgetter

from tests.builders import read_rows


def group_rows(rows: Iterable[dict], *by: str | Callable) -> dict[object, list[dict]]:
    """Group rows by the given columns or by a key function."""
    key = by[0] if callable(by[0]) else itemgetter(*by)
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def read_geolocated_events(tables_dir: str, max_latitude: float = 90) -> list[dict]:
    return [
        row
        for row in read_rows(tables_dir, "incident_events")
        if None not in (row["latitude"], row["longitude"])
        and abs(row["latitude"]) <= max_latitude
        and abs(row["longitude"]) <= 180
    ]


def read_distinct_reports(tables_dir: str) -> list[dict]:
    by_content = {
        tuple(row.values()): row for row in read_rows(tables_dir, "incident_reports")
    }
    return list(by_content.values())


def read_city_centres(tables_dir: str) -> dict[str, dict]:
    return {row["city"]: row for row in read_rows(tables_dir, "city_centres")}


def heat_cell(row: dict) -> tuple[int, int]:
    return math.floor(row["latitude"] * 100), math.floor(row["longitude"] * 100)


def get_source_family(row: dict) -> str:
    families = ("CCTV", "POLICE", "DRONE", "SOS")
    return next(
        (family for family in families if family in (row["source_id"] or "")), "OTHER"
    )


def is_armed(row: dict) -> bool:
    return bool(
        re.search("firearm|knife|explosive", row["weapon_used"] or "", re.IGNORECASE)
    )
