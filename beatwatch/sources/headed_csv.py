"""Reader for CSV exports with varying schemas, resolving columns from each file's header."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_csv,
    trim,
    when,
)

from beatwatch.functions.clock import parse_time
from beatwatch.sources.report_csv import (
    DATE_COLUMNS,
    MISSING_VALUES,
    REPORT_COLUMNS,
    TEXT_COLUMNS,
)
from beatwatch.sources.wire import FIELD_NAMES

_REPORT_HEADERS = [FIELD_NAMES[name] for name in REPORT_COLUMNS]


def read_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read ``path`` recursively as typed reports, setting ``rejected_text`` on invalid records.

    Missing columns are null. Unknown columns are collected in the ``extras`` map; a name that
    collides with a message field or an earlier column gets a suffix, as in ``timestamp.1``. A
    record is rejected if its field count differs from the header's, if its report ID is not an
    integer, or if the header contains no report columns.

    Quoted fields may span lines unless ``multi_line`` is disabled. Disabling it makes large files
    splittable across tasks and prevents an unclosed quote from consuming the following lines.
    """
    files_by_header = _group_files_by_header(spark, path) or {"": []}
    dfs = [
        _read(spark, path, *group, multi_line)
        for group in sorted(files_by_header.items())
    ]
    return reduce(DataFrame.unionByName, dfs)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        (col("_metadata.file_block_start") == 0) & (trim("value") != "")
    )
    line_no = monotonically_increasing_id().alias("line_no")
    numbered = lines.select("_metadata.file_path", "value", line_no)
    files_by_header = defaultdict(list)
    for file, header in (
        numbered.groupBy("file_path").agg(min_by("value", "line_no")).collect()
    ):
        files_by_header[header].append(file)
    return files_by_header


def _read(
    spark: SparkSession, path: str, header: str, files: Sequence[str], multi_line: bool
) -> DataFrame:
    column_names = _unique_column_names(header)
    # Read fields by position, since header names can contain arbitrary characters.
    fields = {name: f"field_{index}" for index, name in enumerate(column_names)}
    raw_df = spark.read.csv(
        path,
        ", ".join(f"{name} string" for name in (*fields.values(), "misfit")),
        header=True,
        escape='"',
        multiLine=multi_line,
        columnNameOfCorruptRecord="misfit",
        recursiveFileLookup=True,
    ).filter(col("_metadata.file_path").isin(files))

    def get_field(column_name: str) -> Column:
        field = col(fields[column_name]) if column_name in fields else lit("")
        return when(~field.isin(*MISSING_VALUES), field)

    raw_id = get_field(FIELD_NAMES["report_id"])
    is_unknown_schema = lit(fields.keys().isdisjoint(_REPORT_HEADERS))
    is_invalid = is_unknown_schema | (
        raw_id.isNotNull() & raw_id.try_cast("bigint").isNull()
    )
    record_text = to_csv(struct(*fields.values()), {"escape": '"'})
    extras = [
        (lit(name), get_field(name))
        for name in column_names
        if name not in _REPORT_HEADERS
    ]
    return raw_df.select(
        "_metadata.file_name",
        coalesce("misfit", when(is_invalid, record_text)).alias("rejected_text"),
        raw_id.try_cast("bigint").alias("report_id"),
        *[
            parse_time(get_field(FIELD_NAMES[name])).alias(name)
            for name in DATE_COLUMNS
        ],
        *[get_field(FIELD_NAMES[name]).alias(name) for name in TEXT_COLUMNS],
        create_map(*sum(extras, ())).cast("map<string, string>").alias("extras"),
    )


def _unique_column_names(header: str) -> list[str]:
    used_names = set(FIELD_NAMES.values()) - set(_REPORT_HEADERS)
    column_names = []
    for raw_name in next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")])) or [
        ""
    ]:
        name, suffix = raw_name.strip(), 0
        while name in used_names:
            suffix += 1
            name = f"{raw_name.strip()}.{suffix}"
        used_names.add(name)
        column_names.append(name)
    return column_names
