"""Incident classification by threat level, weapon and source family."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, upper, when

from beatwatch.functions.clock import micros_between
from beatwatch.functions.geo import has_valid_coordinates

# A window is critical when its incident count exceeds this. Labels are displayed verbatim.
CRITICAL_THRESHOLD = 3
CRITICAL = "🔴 CRITICAL"
MODERATE = "🟡 MODERATE"
LOW = "🟢 LOW"

# Keywords that classify an incident as armed, in descending order of severity.
DANGEROUS_WEAPONS = ("firearm", "knife", "explosive")


class SourceFamily(NamedTuple):
    """A category of reporting source and its map icon."""

    name: str
    icon_color: str
    icon_name: str


# A source matches the first family whose name is a substring of its ID. The last is the fallback.
SOURCE_FAMILIES = (
    SourceFamily("CCTV", "blue", "camera"),
    SourceFamily("POLICE", "darkblue", "shield"),
    SourceFamily("DRONE", "green", "plane"),
    SourceFamily("SOS", "red", "exclamation-triangle"),
    SourceFamily("OTHER", "gray", "info-sign"),
)


def threat_level(threshold: int = CRITICAL_THRESHOLD) -> Column:
    """Return the threat level label for a window's ``crime_count``."""
    count = col("crime_count")
    return when(count <= 0, LOW).when(count <= threshold, MODERATE).otherwise(CRITICAL)


def _matches_weapon(*keywords: str) -> Column:
    return col("weapon_used").rlike("(?iu)" + "|".join(keywords))


def is_armed() -> Column:
    """Check ``weapon_used`` for a dangerous weapon, ignoring Unicode case. Null returns false."""
    return coalesce(_matches_weapon(*DANGEROUS_WEAPONS), lit(False))


def weapon_class() -> Column:
    """Return the most severe dangerous weapon in ``weapon_used``, or null if none matches."""
    return coalesce(
        *[when(_matches_weapon(weapon), weapon) for weapon in DANGEROUS_WEAPONS]
    )


def source_family(attribute: str = "name") -> Column:
    """Return the given attribute of the :class:`SourceFamily` matching ``source_id``."""
    *known_families, fallback = SOURCE_FAMILIES
    matches = [
        when(col("source_id").contains(family.name), getattr(family, attribute))
        for family in known_families
    ]
    return coalesce(*matches, lit(getattr(fallback, attribute)))


def normalized_crime() -> Column:
    """Trim and uppercase ``crime_description``."""
    return upper(trim("crime_description"))


def arrival_lag_micros() -> Column:
    """Return microseconds from ``event_time`` to ``received_at``; clock skew can make it negative."""
    return micros_between(col("event_time"), col("received_at"))


def has_location_and_time() -> Column:
    """Check that the event has valid coordinates and a non-null ``event_time``."""
    return has_valid_coordinates() & col("event_time").isNotNull()
