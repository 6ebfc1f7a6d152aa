"""Conditional and deterministic sum aggregates, which Spark does not provide."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as fixed-point decimals so the result is independent of row order."""
    return F.sum(value.cast("decimal(38,20)")).cast("double")
