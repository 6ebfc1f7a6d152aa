"""Clean the archive for analysis by repairing data quality issues that have a clear cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from beatwatch.functions import geo
from beatwatch.functions.clock import MICROS_PER_DAY, MICROS_PER_MINUTE
from beatwatch.functions.incidents import arrival_lag_micros
from beatwatch.operators.gazetteer import fuzzy_match_unlisted_cities, with_centre
from beatwatch.operators.joins import skew_aware_join
from beatwatch.operators.quality import deduplicate_events

# Assumes a working clock is at most five minutes ahead and delivery takes at most a week.
PLAUSIBLE_LAG_MICROS = (-5 * MICROS_PER_MINUTE, 7 * MICROS_PER_DAY)


def repair_events(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Deduplicate events and repair their city, position and event time.

    ``city_repair``, ``position_repair`` and ``time_repair`` record the repairs applied, and
    ``position_fault`` flags position errors that cannot be repaired. All four are null for valid
    events. Only duplicates are dropped.
    """
    suggestions = fuzzy_match_unlisted_cities(events, centres).dropna(
        subset="suggested_city"
    )
    city_repaired_df = _repair_city_name(deduplicate_events(events), suggestions)
    return _repair_time(_repair_position(city_repaired_df, centres)).select(
        *events.columns,
        "copies",
        "city_repair",
        "position_repair",
        "position_fault",
        "time_repair",
    )


def _repair_city_name(events: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Replace each unlisted city name with its fuzzy match from the gazetteer, if any."""
    return skew_aware_join(
        events, suggestions, ["city"], "event_count", "left"
    ).withColumns(
        {
            "city": coalesce("suggested_city", "city"),
            "city_repair": when(isnotnull("suggested_city"), "respelled"),
        }
    )


def _repair_position(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Fix swapped or negated coordinates, null out invalid ones, and flag those outside their city.

    A swap or sign fix applies only if it places the event near its city or the default centre.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    city_centre = col("centre_latitude"), col("centre_longitude")
    default_centre = tuple(map(lit, geo.DEFAULT_CENTRE))

    def build_result(repair: str | None, *position: Column) -> Column:
        fields = "position_repair: string, latitude: double, longitude: double"
        return struct(lit(repair), *position).cast(f"struct<{fields}>")

    def match_to_centre(lat: Column, lon: Column) -> Column:
        has_sign_error = (
            geo.is_near_centre(-lat, lon)
            | geo.is_near_centre(lat, -lon)
            | geo.is_near_centre(-lat, -lon)
        )
        sign_corrected = [
            when(centre < 0, -F.abs(degrees)).otherwise(F.abs(degrees))
            for degrees, centre in ((latitude, lat), (longitude, lon))
        ]
        return (
            when(geo.is_near_centre(lat, lon), build_result(None, latitude, longitude))
            .when(
                geo.is_near_centre(lon, lat),
                build_result("swapped", longitude, latitude),
            )
            .when(has_sign_error, build_result("negated", *sign_corrected))
        )

    is_valid = geo.has_valid_coordinates() & ((latitude != 0) | (longitude != 0))
    is_missing = latitude.isNull() & longitude.isNull()
    repaired_position = coalesce(
        match_to_centre(*city_centre),
        match_to_centre(*default_centre),
        when(is_valid | is_missing, build_result(None, latitude, longitude)),
        build_result("cleared", lit(None), lit(None)),
    )
    fault = when(geo.is_near_centre(*default_centre), "default_centre").otherwise(
        "elsewhere"
    )
    return (
        with_centre(events, centres)
        .withColumn("placed", repaired_position)
        .drop("latitude", "longitude")
        .select("*", "placed.*")
        .withColumn("position_fault", when(~geo.is_near_centre(*city_centre), fault))
    )


def _repair_time(events: DataFrame) -> DataFrame:
    """Fall back to ``received_at`` when ``event_time`` is missing or implausible."""
    is_plausible = coalesce(
        arrival_lag_micros().between(*PLAUSIBLE_LAG_MICROS), lit(False)
    )
    return events.withColumns(
        {
            "event_time": when(is_plausible, col("event_time")).otherwise(
                col("received_at")
            ),
            "time_repair": when(~is_plausible, "from_arrival"),
        }
    )
