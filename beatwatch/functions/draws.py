"""Hash-based pseudorandom values that are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def hash_bucket(bits: int, *columns: Column | str) -> Column:
    """Hash ``columns`` uniformly into one of ``2 ** bits`` buckets."""
    return shiftrightunsigned(xxhash64(*columns), 64 - bits)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in [0, 1)."""
    return hash_bucket(53, *columns) / float(2**53)


def choose_by_draw(choices: Sequence[str], random_value: Column) -> Column:
    """Select an element of ``choices`` using a value from :func:`uniform`."""
    return lit(list(choices))[floor(random_value * len(choices)).cast("int")]
