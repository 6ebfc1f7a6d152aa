"""Join and union helpers that tolerate data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from beatwatch.scratch import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 2**20

# A key is hot if its row count exceeds both HOT_KEY_ROWS and 1/_MOST_HOT_KEYS of all rows.
HOT_KEY_ROWS = 1_000_000
_MOST_HOT_KEYS = 10_000

# Skew detection uses _LOTS hash buckets. A bucket with at most CROWDED_ROWS rows is never skewed.
_LOTS = 10_000
CROWDED_ROWS = 10_000


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a join hint based on its measured size.

    Spark's size estimate for an aggregate is too imprecise to avoid shuffling the large side.
    """
    lookup, metrics = materialize_with_metrics(lookup, size=size_in_bytes())
    return with_join_hint(lookup, metrics.size)


def size_in_bytes() -> Column:
    """Sum the byte length of all rows as JSON, accounting for variable-length text and arrays."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def with_join_hint(lookup: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the lookup's measured ``size`` is within the broadcast limit.

    Otherwise hint a sort-merge join of two plain shuffles, the plan shape that lets adaptive
    query execution split a hot key across tasks.
    """
    return lookup.hint("broadcast" if size <= BROADCAST_LIMIT_BYTES else "merge")


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup whose ``count_col`` holds their count per key.

    A small lookup is broadcast. Otherwise hot keys are salted: their lookup rows are replicated
    per salt value and their ``rows`` are spread over the replicas, so no task gets a whole hot key.
    """
    lookup, metrics = materialize_with_metrics(
        lookup, size=size_in_bytes(), rows=F.sum(count_col)
    )
    if metrics.size <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    rows_per_salt = max(HOT_KEY_ROWS, metrics.rows // _MOST_HOT_KEYS)
    num_salts = greatest(ceil(col(count_col) / rows_per_salt), lit(1))
    hot_keys = materialize_lookup(
        lookup.filter(num_salts > 1).select(*keys, num_salts.alias("shares"))
    )
    salt = spark_partition_id() % coalesce("shares", lit(1))
    salted_rows = rows.join(hot_keys, list(keys), "left").withColumn("salt", salt)
    salted_lookup = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "shares", "salt"
    )


def is_skewed_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with too many ``rows`` to sort in one task.

    Keys are hashed into a fixed number of buckets. A bucket exceeding both ``CROWDED_ROWS`` and
    twice the mean count is skewed, including any small keys in it. This eagerly scans the key
    columns, but shuffles and collects only one count per bucket.
    """
    bucket = pmod(xxhash64(*keys), lit(_LOTS))
    counts = dict(rows.groupBy(bucket).count().collect())
    threshold = max(CROWDED_ROWS, 2 * sum(counts.values()) // _LOTS)
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > threshold]
    )


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def null_safe_outer_join(keys: Sequence[str], *parts: DataFrame) -> DataFrame:
    """Full-outer-join DataFrames that have one row per key, treating null keys as equal."""
    unioned = union_by_name(*parts)
    aggregates = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*aggregates)
