"""Top-N rows, prefix sums and exact quantiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from beatwatch.functions.clock import floor_div
from beatwatch.operators.joins import skew_aware_join
from beatwatch.scratch import materialize, materialize_with_metrics

# Number of value bits resolved in each radix select pass.
_DIGIT_BITS = 20

# The median is selected by sorting once its bucket has at most SORT_ROWS rows. Until then, the
# bucket is split into _PARTS equal-width sub-buckets.
SORT_ROWS = 1_000_000
_PARTS = 4096


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
    spread: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark reduces each input partition to ``limit`` rows per group before the shuffle. If even
    ``limit`` rows from each partition would overload one task, set ``spread`` to add a salted
    stage that distributes each group across that many tasks.
    """
    if spread > 1:
        salted_df = rows.withColumn("salt", spark_partition_id() % spread)
        rows = top_per_group(salted_df, [*keys, "salt"], order, limit, rank_col).drop(
            "salt", rank_col
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def with_exclusive_prefix_sum(
    rows: DataFrame, order: str, weight: str, block: Column
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight`` over all rows with a smaller ``order``.

    ``order`` must be unique, and ``block`` must partition it into contiguous ranges. Blocks are
    summed in parallel; only one total per block passes through the unpartitioned window.
    """

    def sum_preceding(window) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(weight).over(preceding_frame), lit(0))

    rows_with_block = materialize(rows.withColumn("block", block))
    block_offsets = (
        rows_with_block.groupBy("block")
        .agg(F.sum(weight).alias(weight))
        .select("block", sum_preceding(Window.orderBy("block")).alias("carried"))
    )
    return (
        rows_with_block.withColumn(
            "preceding", sum_preceding(Window.partitionBy("block").orderBy(order))
        )
        .join(block_offsets, "block")
        .withColumn("preceding", col("preceding") + col("carried"))
        .drop("block", "carried")
    )


def exact_quantiles(
    histogram: DataFrame, key: str, quantiles: Mapping[str, Fraction], value_bits: int
) -> DataFrame:
    """Return the value at ascending rank ceil(q * n) for each ``key`` and quantile q.

    ``histogram`` holds an integer ``value`` of up to ``value_bits`` bits and its ``weight``, and
    is scanned once per digit. This is a radix select: count by the leading digit of the value,
    find the digit containing the target rank, and repeat on only those rows. The number of rows
    sorted per key never exceeds the radix.
    """
    histogram = histogram.select(struct(key).alias("group"), "value", "weight")
    first_shift, *shifts = reversed(range(0, value_bits, _DIGIT_BITS))

    def count_by_prefix(rows: DataFrame, shift: int, *keys: str) -> DataFrame:
        prefix = shiftright("value", shift).alias("prefix")
        aggregates = F.sum("weight").alias("weight"), count("*").alias("rows")
        counts = rows.groupBy(*keys, prefix).agg(*aggregates)
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy(*keys).orderBy("prefix")
        )
        return counts.withColumn("below", cumulative_weight - col("weight"))

    def select_quantile_buckets(counts: DataFrame) -> DataFrame:
        rank_in_bucket = (col("place") - col("below")).alias("place")
        selected = counts.filter(rank_in_bucket.between(1, col("weight")))
        return selected.select(
            "group", "quantile", "prefix", rank_in_bucket, col("rows").alias("load")
        )

    target_ranks = [
        struct(
            lit(name).alias("quantile"),
            (
                -floor_div(-col("total") * fraction.numerator, fraction.denominator)
            ).alias("place"),
        )
        for name, fraction in quantiles.items()
    ]
    quantile_buckets = select_quantile_buckets(
        count_by_prefix(histogram, first_shift, "group")
        .withColumn("total", F.sum("weight").over(Window.partitionBy("group")))
        .select("*", inline(array(*target_ranks)))
    )
    for shift in shifts:
        prefixed = histogram.withColumn(
            "prefix", shiftright("value", shift + _DIGIT_BITS)
        )
        candidates = skew_aware_join(
            prefixed, quantile_buckets, ["group", "prefix"], "load"
        ).drop("prefix")
        quantile_buckets = select_quantile_buckets(
            count_by_prefix(candidates, shift, "group", "quantile", "place")
        )

    def pivot_quantile(name: str) -> Column:
        return F.max(when(col("quantile") == name, col("prefix"))).alias(name)

    return quantile_buckets.groupBy(col("group")[key].alias(key)).agg(
        *map(pivot_quantile, quantiles)
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], coarse: Column) -> DataFrame:
    """Return each group's ``median``: the ``value`` at rank ceil(n / 2) of its n finite values.

    Intended for high-cardinality values, whose histogram would be as large as ``rows``. Values are
    counted in a few buckets defined by ``coarse``, which must be non-decreasing in the value. Only
    the median's bucket is refined, so ``rows`` is typically scanned twice and never materialized.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    rows = rows.filter(value.isNotNull()).select(struct(*keys).alias("group"), value)

    def count_by_bucket(
        df: DataFrame, bucket: Column, *passthrough_cols: str
    ) -> DataFrame:
        buckets = df.groupBy("group", *passthrough_cols, bucket.alias("bucket")).agg(
            count("*").alias("weight"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy("group").orderBy("bucket")
        )
        return buckets.withColumn("below", cumulative_weight - col("weight"))

    total = F.sum("weight").over(Window.partitionBy("group"))
    buckets = count_by_bucket(rows, coarse).withColumns(
        {"total": total, "place": floor_div(total + 1, 2)}
    )
    while True:
        rank_in_bucket = (col("place") - col("below")).alias("place")
        median_buckets = buckets.filter(rank_in_bucket.between(1, col("weight")))
        median_buckets, unresolved = materialize_with_metrics(
            median_buckets.select(
                "group", "total", rank_in_bucket, "weight", low, high
            ),
            rows=F.max(when(low < high, col("weight"))),
        )
        if not unresolved.rows:
            return median_buckets.select("group.*", low.alias("median"))
        candidates = skew_aware_join(rows, median_buckets, ["group"], "total").filter(
            value.between(low, high)
        )
        sub_bucket = floor(try_divide(value - low, high - low) * _PARTS)
        buckets = count_by_bucket(
            candidates,
            value if unresolved.rows <= SORT_ROWS else sub_bucket,
            "total",
            "place",
        )
