"""Report table operators: deduplication, upserts, reporting delays and random sampling."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    sha2,
    shiftright,
    unhex,
    when,
)

from beatwatch.functions.clock import MICROS_PER_SECOND, floor_div, micros_between
from beatwatch.functions.draws import DEFAULT_SEED, hash_bucket, uniform
from beatwatch.functions.incidents import normalized_crime
from beatwatch.functions.sums import sum_where
from beatwatch.operators.joins import (
    skew_aware_join,
    materialize_lookup,
    null_safe_outer_join,
)
from beatwatch.operators.ranking import (
    exact_quantiles,
    top_per_group,
    with_exclusive_prefix_sum,
)
from beatwatch.scratch import materialize

# Sampling uses 2 ** 20 hash buckets, whose sizes are prefix-summed in 2 ** 10 blocks.
_BUCKET_BITS = 20


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Drop exact duplicates and the ``remarks`` column, keeping every amended version.

    Remarks can be long, so a hash of the full text is shuffled instead.
    """
    hashed = reports.withColumn("remarks", unhex(sha2("remarks", 256)))
    return hashed.distinct().drop("remarks")


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest CSV record per report from ``updates`` into ``target``.

    A record replaces all rows of its report. ``outcome`` is 'kept', 'replaced' or 'inserted'.
    """
    latest_first = [desc("file_name"), desc("line_no")]
    latest_updates = materialize(
        top_per_group(updates, ["report_id"], latest_first, 1).select(*target.columns)
    )
    matched_counts = materialize(
        target.groupBy("report_id").count().join(latest_updates, "report_id", "semi")
    )
    outcome = when(isnull("count"), "inserted").otherwise("replaced")
    upserted = latest_updates.join(matched_counts, "report_id", "left").withColumn(
        "outcome", outcome
    )
    unchanged = skew_aware_join(
        target, matched_counts, ["report_id"], "count", "left"
    ).filter(isnull("count"))
    return (
        unchanged.withColumn("outcome", lit("kept")).unionByName(upserted).drop("count")
    )


def delay_statistics(reports: DataFrame) -> DataFrame:
    """Compute exact percentiles of the occurrence-to-report delay in seconds, per crime type."""
    delay_micros = micros_between(col("date_of_occurrence"), col("date_reported"))
    delays = materialize(
        deduplicate_reports(reports)
        .groupBy(
            normalized_crime().alias("crime"),
            floor_div(delay_micros, MICROS_PER_SECOND).alias("value"),
        )
        .agg(count("*").alias("weight"))
    )
    delay = col("value")
    counts = delays.groupBy("crime").agg(
        F.sum("weight").alias("report_count"),
        sum_where(delay.isNull(), "weight").alias("undated_count"),
        sum_where(delay < 0, "weight").alias("negative_count"),
        F.max(when(delay >= 0, delay)).alias("max_seconds"),
    )
    probabilities = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    percentiles = exact_quantiles(
        delays.filter(delay >= 0), "crime", probabilities, value_bits=40
    )
    return null_safe_outer_join(["crime"], counts, percentiles).select(
        "crime",
        "report_count",
        "undated_count",
        "negative_count",
        *probabilities,
        "max_seconds"
    )


def sample_with_replacement(
    df: DataFrame, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly with replacement, numbered by ``draw_no``.

    Rows are ordered by hash bucket and then by value, independent of file layout, and each draw
    is a random position in that order. Bucket sizes alone determine a position's bucket, so only
    the rows in the sampled buckets are shuffled.
    """
    bucketed = df.withColumn("bucket", hash_bucket(_BUCKET_BITS, *df.columns))
    buckets = with_exclusive_prefix_sum(
        bucketed.groupBy("bucket").count(),
        order="bucket",
        weight="count",
        block=shiftright("bucket", _BUCKET_BITS // 2),
    )
    row_count = df.count()
    stride = max(1, row_count // sample_size)
    position = col("place")
    first_position = col("preceding")

    draws = df.sparkSession.range(1, sample_size + 1).select(
        col("id").cast("int").alias("draw_no"),
        floor(uniform(lit(seed), "id") * row_count).alias("place"),
    )
    last_position = first_position + col("count") - 1
    strides = sequence(
        floor_div(first_position, stride), floor_div(last_position, stride)
    )
    bucket_draws = materialize_lookup(
        buckets.withColumn("stride", explode(strides))
        .join(draws.withColumn("stride", floor_div(position, stride)), "stride")
        .filter(position.between(first_position, last_position))
        .select("draw_no", "bucket", (position - first_position).alias("place"))
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("bucket").orderBy(*df.columns)
    )
    return (
        bucketed.join(bucket_draws, "bucket", "semi")
        .groupBy("bucket", *df.columns)
        .count()
        .withColumn("preceding", cumulative_count - col("count"))
        .join(bucket_draws, "bucket")
        .filter(position.between(first_position, last_position))
        .select("draw_no", *df.columns)
    )
