"""Hotspot analysis: incident concentration, emerging hotspots and repeat incidents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from beatwatch.functions import geo
from beatwatch.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    floor_div,
)
from beatwatch.functions.incidents import CRITICAL_THRESHOLD, normalized_crime
from beatwatch.functions.sums import sum_where
from beatwatch.operators.components import connected_components
from beatwatch.operators.heat import cell_counts
from beatwatch.operators.joins import is_skewed_key, union_by_name
from beatwatch.operators.ranking import top_per_group
from beatwatch.operators.trends import (
    days_before,
    filter_to_last_days,
    last_archive_day,
)
from beatwatch.scratch import materialize

_CRIME_BLOCK_KEYS = ("crime", *geo.CELL_COLUMNS)


def top_blocks(events: DataFrame, per_city: int = 5) -> DataFrame:
    """Return each city's top blocks by event count, with their share and most frequent crime."""
    events_with_city = events.filter(col("city").isNotNull())
    crime = col("crime_description")
    most_frequent = F.min(when(crime.isNotNull(), struct(-col("event_count"), crime)))
    blocks = materialize(
        cell_counts(
            events_with_city, "city", crime, cells_per_degree=geo.BLOCK_CELLS_PER_DEGREE
        )
        .groupBy("city", *geo.CELL_COLUMNS)
        .agg(
            F.sum("event_count").alias("event_count"),
            most_frequent["crime_description"].alias("top_crime"),
        )
    )
    city_totals = blocks.groupBy("city").agg(F.sum("event_count").alias("city_events"))
    rank_order = [desc("event_count"), *geo.CELL_COLUMNS]
    share = (col("event_count") / col("city_events")).alias("city_share")
    return (
        top_per_group(blocks, ["city"], rank_order, per_city, "hotspot_rank")
        .join(city_totals, "city")
        .select(
            "city", "hotspot_rank", *geo.CELL_COLUMNS, "event_count", share, "top_crime"
        )
    )


def compute_crime_concentration(events: DataFrame) -> DataFrame:
    """Compute each city's Gini coefficient and the fewest blocks covering 25% and 50% of events.

    Blocks are grouped by event count. A city with n events has at most sqrt(2n) distinct counts,
    and only those are sorted.
    """
    events_with_city = events.filter(col("city").isNotNull())
    event_count = col("event_count")
    num_blocks = col("count")
    cumulative_window = Window.partitionBy("city").orderBy(event_count.desc())
    city_window = Window.partitionBy("city")
    histogram = (
        cell_counts(
            events_with_city, "city", cells_per_degree=geo.BLOCK_CELLS_PER_DEGREE
        )
        .groupBy("city", event_count)
        .count()
        .withColumns(
            {
                "busier_blocks": F.sum(num_blocks).over(cumulative_window) - num_blocks,
                "busier_events": F.sum(event_count * num_blocks).over(cumulative_window)
                - event_count * num_blocks,
                "all_blocks": F.sum(num_blocks).over(city_window),
                "all_events": F.sum(event_count * num_blocks).over(city_window),
            }
        )
    )

    def count_blocks_for_share(denominator: int) -> Column:
        remaining = greatest(
            col("all_events") / denominator - col("busier_events"), lit(0)
        )
        return F.sum(least(ceil(remaining / event_count), num_blocks))

    gini_weight = (col("all_blocks") - num_blocks - 2 * col("busier_blocks")) / col(
        "all_blocks"
    )
    return histogram.groupBy("city").agg(
        F.max("all_events").alias("event_count"),
        F.max("all_blocks").alias("occupied_blocks"),
        count_blocks_for_share(4).alias("blocks_for_quarter"),
        count_blocks_for_share(2).alias("blocks_for_half"),
        F.sum(gini_weight * event_count * num_blocks / col("all_events")).alias("gini"),
    )


def find_emerging_hotspots(
    events: DataFrame, baseline_weeks: int = 4, min_growth: int = 2
) -> DataFrame:
    """Find cells whose latest weekly count is critical and over ``min_growth`` times baseline."""
    last_day = last_archive_day(events)
    age = days_before(last_day)
    recent = col("recent_count")
    baseline = col("baseline_count")
    return (
        filter_to_last_days(events, 7 * (baseline_weeks + 1), last_day)
        .filter(geo.has_valid_coordinates())
        .groupBy(*geo.grid_cell(geo.HEAT_CELLS_PER_DEGREE))
        .agg(
            count_if(age < 7).alias("recent_count"),
            count_if(age >= 7).alias("baseline_count"),
        )
        .filter(
            (recent > CRITICAL_THRESHOLD)
            & (baseline_weeks * recent > min_growth * baseline)
        )
        .withColumn("growth", try_divide(baseline_weeks * recent, baseline))
    )


def getis_ord_scores(events: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* score of each occupied cell against its city's occupied cells.

    A score above about 2 means the cell's 3x3 neighborhood has more events than expected by chance.
    """
    cells = materialize(
        cell_counts(events.filter(col("city").isNotNull()), "city").drop("armed_count")
    )
    is_centre = (col("dy") == 0) & (col("dx") == 0)
    neighborhoods = (
        cells.select("*", geo.explode_neighbour_offsets())
        .groupBy("city", *geo.neighbour_cell())
        .agg(
            F.max(when(is_centre, col("event_count"))).alias("event_count"),
            F.count("*").cast("int").alias("block_cells"),
            F.sum("event_count").alias("block_events"),
        )
        .filter(col("event_count").isNotNull())
    )

    # Decimals keep the squares of very large counts exact, so zero variance is exactly 0.
    count = col("event_count").cast("decimal(14,0)")
    city_stats = cells.groupBy("city").agg(
        F.count("*").alias("cells"),
        F.sum(count).alias("total"),
        F.sum(count * count).alias("squares"),
    )
    n = col("cells")
    w = col("block_cells")
    total = col("total")
    excess = (n * col("block_events").cast("decimal(14,0)") - w * total).cast("double")
    scaled_variance = (n * col("squares") - total * total).cast("double")
    z_score = try_divide(excess, sqrt(try_divide(scaled_variance * w * (n - w), n - 1)))
    return neighborhoods.join(city_stats, "city").select(
        *neighborhoods.columns, z_score.alias("z_score")
    )


def find_hot_regions(events: DataFrame, density_factor: int = 2) -> DataFrame:
    """Find connected regions of blocks with at least ``density_factor`` times the mean count."""
    cells = materialize(
        cell_counts(events, cells_per_degree=geo.BLOCK_CELLS_PER_DEGREE).drop(
            "armed_count"
        )
    )
    num_cells, total_events = cells.agg(F.count("*"), F.sum("event_count")).first()
    min_count = -(-density_factor * total_events // num_cells) if num_cells else 0

    def node_id(dy: int = 0, dx: int = 0) -> Column:
        return (col("cell_y").cast("bigint") + dy) * 2**32 + col("cell_x") + dx

    dense_cells = cells.filter(col("event_count") >= min_count).withColumn(
        "node", node_id()
    )
    forward_neighbors = array(
        node_id(0, 1), node_id(1, -1), node_id(1, 0), node_id(1, 1)
    )
    edges = dense_cells.select("node", explode(forward_neighbors).alias("other")).join(
        dense_cells.select(col("node").alias("other")), "other", "semi"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("region"))
        .agg(
            F.min("cell_y").alias("region_y"),
            min_by("cell_x", "node").alias("region_x"),
            F.count("*").alias("cell_count"),
            F.sum("event_count").alias("event_count"),
            F.max("event_count").alias("peak_count"),
            F.max("cell_y").alias("max_y"),
            F.min("cell_x").alias("min_x"),
            F.max("cell_x").alias("max_x"),
        )
        .drop("region")
    )


def repeat_rates(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute the share of events that are repeats, per crime type.

    A repeat follows the same crime in the same block by 1 hour to ``within_days`` days. Events are
    shuffled once by crime and block, then sorted per key. A skewed key would overload its task
    that way, so its events are evaluated in hourly buckets instead.
    """
    incidents = (
        events.filter(geo.has_valid_coordinates())
        .dropna(subset=["event_time", "crime_description"])
        .select(
            normalized_crime().alias("crime"),
            *geo.grid_cell(geo.BLOCK_CELLS_PER_DEGREE),
            epoch_micros(col("event_time")).alias("micros"),
        )
    )
    is_skewed = is_skewed_key(incidents, _CRIME_BLOCK_KEYS)
    lookback_micros = within_days * MICROS_PER_DAY
    flagged = union_by_name(
        _flag_repeats_by_window(incidents.filter(~is_skewed), lookback_micros),
        _flag_repeats_by_hour(incidents.filter(is_skewed), lookback_micros),
    )
    return (
        flagged.groupBy("crime")
        .agg(
            F.sum("count").alias("event_count"),
            sum_where(col("is_repeat"), "count").alias("repeat_count"),
        )
        .withColumn("repeat_rate", col("repeat_count") / col("event_count"))
    )


def _flag_repeats_by_window(incidents: DataFrame, lookback_micros: int) -> DataFrame:
    """Flag an event if the latest one at least an hour older is within ``lookback_micros``."""
    time_window = Window.partitionBy(*_CRIME_BLOCK_KEYS).orderBy("micros")
    prior_window = time_window.rangeBetween(Window.unboundedPreceding, -MICROS_PER_HOUR)
    is_repeat = col("micros") <= F.max("micros").over(prior_window) + lookback_micros
    return incidents.select(
        "crime", lit(1).alias("count"), is_repeat.alias("is_repeat")
    )


def _flag_repeats_by_hour(incidents: DataFrame, lookback_micros: int) -> DataFrame:
    """Flag the same repeats as ``_flag_repeats_by_window``, using extra shuffles to handle skew.

    Only the first and last event of each clock hour affect later events. An event is a repeat if
    the previous hour's first event is at least an hour older, or if the last event of any earlier
    hour is within the lookback. Only hourly buckets are sorted, never individual events.
    """
    micros = col("micros")
    timestamp_counts = materialize(
        incidents.groupBy(*_CRIME_BLOCK_KEYS, micros).count()
    ).withColumn("hour", floor_div(micros, MICROS_PER_HOUR))

    hour_window = Window.partitionBy(*_CRIME_BLOCK_KEYS).orderBy("hour")
    previous_hour = hour_window.rangeBetween(-1, -1)
    earlier_hours = hour_window.rangeBetween(Window.unboundedPreceding, -2)
    hourly_bounds = (
        timestamp_counts.groupBy(*_CRIME_BLOCK_KEYS, "hour")
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
        .select(
            *_CRIME_BLOCK_KEYS,
            "hour",
            (F.min("first").over(previous_hour) + MICROS_PER_HOUR).alias(
                "repeats_from"
            ),
            (F.max("last").over(earlier_hours) + lookback_micros).alias("repeats_to"),
        )
    )
    is_repeat = (micros >= col("repeats_from")) | (micros <= col("repeats_to"))
    return timestamp_counts.join(hourly_bounds, [*_CRIME_BLOCK_KEYS, "hour"]).select(
        "crime", "count", is_repeat.alias("is_repeat")
    )
