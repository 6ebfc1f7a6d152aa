"""Read and parse CSV exports of the report table.

Exports are read as numbered lines, because malformed lines must be reported with their position
and later lines override earlier ones. Records never span lines, so large files are splittable.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    lit,
    monotonically_increasing_id,
    when,
)

from beatwatch.functions.clock import parse_time
from beatwatch.operators.joins import materialize_lookup
from beatwatch.scratch import materialize

DATE_COLUMNS = ("date_reported", "date_of_occurrence")
TEXT_COLUMNS = ("city", "crime_description", "weapon_used", "remarks")
REPORT_COLUMNS = ("report_id", *DATE_COLUMNS, *TEXT_COLUMNS)

# Strings that represent null in the exports.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "None", "null")

# Spark's CSV reader silently repairs stray quotes, so validate records with a regex instead.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf'\A(?:\d{{1,18}}|"\d{{1,18}}")(?:,{_FIELD_PATTERN}){{{len(REPORT_COLUMNS) - 1}}}\z'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into ``file_name``, ``line_no`` and ``line_text`` columns.

    A line number is the line's position in its file split plus the line count of all preceding
    splits, which avoids sorting or shuffling the text. The files are scanned only once, because
    a second scan could produce different splits.
    """
    raw_lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line_text"),
    )
    lines = materialize(raw_lines)
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split"))
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select("file_path", "split", (last_line_no - col("last_id")).alias("shift"))
    )
    return lines.join(materialize_lookup(split_offsets), ["file_path", "split"]).select(
        "file_name", (col("row_id") + col("shift")).alias("line_no"), "line_text"
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed reports, keeping ``file_name`` and ``line_no``.

    Unparseable dates become null and their rows are kept. Text is not trimmed.
    """
    schema = ", ".join(f"{name} string" for name in REPORT_COLUMNS)
    parsed = lines.filter(_has_content() & _is_record()).withColumn(
        "fields", from_csv("line_text", lit(schema), {"escape": '"'})
    )

    def get_field_or_null(name: str) -> Column:
        field = col("fields")[name]
        return when(~field.isin(*MISSING_VALUES), field)

    return parsed.select(
        "file_name",
        "line_no",
        get_field_or_null("report_id").try_cast("bigint").alias("report_id"),
        *[parse_time(get_field_or_null(name)).alias(name) for name in DATE_COLUMNS],
        *[get_field_or_null(name).alias(name) for name in TEXT_COLUMNS],
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, excluding headers and empty lines."""
    return lines.filter(_has_content() & ~_is_record())


def _has_content() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _is_record() -> Column:
    return col("line_text").rlike(_RECORD_PATTERN)
