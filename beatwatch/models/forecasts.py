"""One-week forecasts of incident counts and hot spots per listed city, with holdout actuals.

Both models hold out the archive's last week and train on the seven weeks before it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from beatwatch.functions import geo
from beatwatch.functions.sums import sum_where
from beatwatch.operators.heat import cell_counts
from beatwatch.operators.ranking import top_per_group
from beatwatch.operators.trends import days_before, filter_to_last_days

TRAINING_WEEKS = 7

# Half-life of the exponential decay applied to a cell's daily scores.
HOTSPOT_HALF_LIFE_DAYS = 14


def _select_study_period(
    events: DataFrame, centres: DataFrame, last_day: date | None
) -> DataFrame:
    """Select recent events in listed cities and add ``age`` in days (0-6 is the forecast week)."""
    recent = filter_to_last_days(events, 7 * (TRAINING_WEEKS + 1), last_day)
    return recent.withColumn("age", days_before(last_day)).join(centres, "city", "semi")


def daily_load(
    events: DataFrame, centres: DataFrame, last_day: date | None
) -> DataFrame:
    """Return actual and predicted daily counts per listed city for the week ending ``last_day``.

    The forecast is the city's daily mean plus a weekend effect and a day-of-week effect. Each
    effect gets James-Stein shrinkage based on its size relative to the city's week-to-week noise,
    so a small city gets a flat forecast and a large one keeps its weekly seasonality.
    """
    age, count = col("age"), col("count")
    squared_count = count.cast("decimal(14,0)") * count
    weekday_stats = (
        _select_study_period(events, centres, last_day)
        .groupBy("city", "age")
        .count()
        .groupBy("city", (age % 7).alias("age"))
        .agg(
            F.sum(when(age < 7, count)).alias("actual_count"),
            (F.sum(when(age >= 7, count)) / TRAINING_WEEKS).alias("day_mean"),
            F.sum(when(age >= 7, squared_count)).cast("double").alias("squares"),
        )
    )
    day = col("forecast_date")
    forecast_week = (
        centres.select("city", explode(sequence(lit(0), lit(6))).alias("age"))
        .withColumn("forecast_date", date_sub(lit(last_day).cast("date"), age))
        .filter(day.isNotNull())
        .join(weekday_stats, ["city", "age"], "left")
        .fillna(0)
    )

    def city_mean(value: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy("city", *partition_cols).orderBy(day)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return avg(value).over(full_frame)

    day_mean = col("day_mean")
    noise = col("noise")
    day_type_mean = city_mean(day_mean, weekday(day) >= 5)
    variance = (col("squares") - TRAINING_WEEKS * day_mean * day_mean) / (
        TRAINING_WEEKS - 1
    )
    effects = forecast_week.withColumns(
        {
            "level": city_mean(day_mean),
            "weekend_effect": day_type_mean - city_mean(day_mean),
            "weekday_effect": day_mean - day_type_mean,
            "noise": greatest(city_mean(variance), lit(0.0)) / TRAINING_WEEKS,
        }
    )

    def shrink_effect(name: str, degrees_of_freedom: int) -> Column:
        effect = col(name)
        shrinkage_factor = 1 - try_divide(
            degrees_of_freedom * noise, 7 * city_mean(effect * effect)
        )
        return effect * greatest(shrinkage_factor, lit(0.0))

    forecast = (
        col("level")
        + shrink_effect("weekend_effect", 1)
        + shrink_effect("weekday_effect", 5)
    )
    return effects.select(
        "city",
        day,
        "actual_count",
        greatest(forecast, lit(0.0)).alias("predicted_count"),
    )


def patrol_cells(
    events: DataFrame, centres: DataFrame, last_day: date | None, per_city: int = 5
) -> DataFrame:
    """Return the top cells to patrol in the week ending ``last_day``, with their actual counts.

    Hot spots change over time, so recent days are weighted more heavily. Each day contributes the
    square root of its event count, so a consistently active cell outranks one with a single spike.
    """
    age, count = col("age"), col("event_count")
    weight = sqrt(count) * F.pow(0.5, age / HOTSPOT_HALF_LIFE_DAYS)
    cells = (
        cell_counts(_select_study_period(events, centres, last_day), "city", "age")
        .groupBy("city", *geo.CELL_COLUMNS)
        .agg(
            F.sum(when(age >= 7, (weight * 1e6).cast("bigint"))).alias("score"),
            sum_where(age < 7, "event_count").alias("actual_count"),
        )
        .filter(col("score").isNotNull())
    )
    top_cells = top_per_group(
        cells, ["city"], [desc("score"), *geo.CELL_COLUMNS], per_city, "pick_rank"
    )
    return top_cells.select("city", "pick_rank", *geo.CELL_COLUMNS, "actual_count")
