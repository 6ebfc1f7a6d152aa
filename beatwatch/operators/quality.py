"""Data quality checks for the feed: duplicates, schema drift, offset gaps and source health."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    isnull,
    lit,
    log2,
    max_by,
    min_by,
    octet_length,
    posexplode,
    shiftright,
    signum,
    size,
    struct,
    when,
)

from beatwatch.functions.clock import MICROS_PER_SECOND
from beatwatch.functions.geo import has_valid_coordinates
from beatwatch.functions.incidents import arrival_lag_micros
from beatwatch.functions.sums import sum_where
from beatwatch.functions.text import composite_key
from beatwatch.operators.joins import null_safe_outer_join, union_by_name
from beatwatch.operators.ranking import exact_medians
from beatwatch.sources import wire

# An event that arrives later than this may miss the alert job's watermark.
LATE_AFTER_SECONDS = 60


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest arrival of each event, adding ``copies`` and ``last_received_at``.

    Rows are duplicates when they differ only in ``event_id`` and ``received_at``.
    """
    arrival_cols = ["received_at", "event_id"]
    dedup_keys = [name for name in events.columns if name not in arrival_cols]
    return (
        events.groupBy(*dedup_keys)
        .agg(
            F.min(struct(*arrival_cols)).alias("first"),
            count("*").alias("copies"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("first.*", "*")
        .select(*events.columns, "copies", "last_received_at")
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that cannot be counted in any window, with the ``reason`` and raw payload."""
    invalid_df = wire.decode_and_validate(messages, ["time_text"]).filter(
        col("reason").isNotNull()
    )
    time_is_string = wire.is_string_field("time_text")
    return invalid_df.select(
        "log_partition",
        "log_offset",
        "log_time",
        "reason",
        when(time_is_string, col("time_text")).alias("time_text"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload",
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per top-level field and JSON type.

    Messages are pre-aggregated by payload schema before their fields are exploded.
    """
    schema_counts = (
        wire.field_kinds(messages)
        .groupBy("names", "kinds")
        .agg(
            count("*").alias("messages"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
    )
    later_names = F.slice("names", col("place") + 2, size("names"))
    alert_fields = [wire.FIELD_NAMES[name] for name in wire.ALERT_COLUMNS]
    return (
        schema_counts.select("*", posexplode("names").alias("place", "field_name"))
        .filter(~array_contains(later_names, col("field_name")))
        .groupBy("field_name", get("kinds", "place").alias("json_kind"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_alert_schema", col("field_name").isin(alert_fields))
    )


def audit_partitions(
    messages: DataFrame, bucket_bits: tuple[int, ...] = (18, 40)
) -> DataFrame:
    """Report the load, offset gaps and out-of-order timestamps of each log partition.

    Each message starts as a single-offset range. Adjacent ranges are merged within successively
    wider offset buckets, so no sort covers more than one bucket of a partition.
    """
    offset_ranges = messages.select(
        "log_partition",
        *[col("log_offset").alias(f"{bound}_offset") for bound in ("first", "last")],
        *[col("log_time").alias(f"{bound}_time") for bound in ("first", "last")],
        lit(1).alias("messages"),
        lit(0).alias("gaps"),
        lit(0).alias("time_reversals"),
        coalesce(octet_length("payload"), lit(0)).alias("payload_bytes"),
    )
    for bits in bucket_bits:
        bucketed_df = offset_ranges.withColumn(
            "range", shiftright("first_offset", bits)
        )
        offset_ranges = _merge_offset_ranges(bucketed_df, "log_partition", "range")
    partitions = _merge_offset_ranges(offset_ranges, "log_partition")

    expected_count = col("last_offset") - col("first_offset") + 1
    return partitions.select(
        "log_partition",
        "messages",
        "first_offset",
        "last_offset",
        (expected_count - col("messages")).alias("missing_offsets"),
        "gaps",
        "time_reversals",
        "payload_bytes",
        (col("messages") / messages.agg(count("*")).scalar()).alias("load_share"),
    )


def _merge_offset_ranges(offset_ranges: DataFrame, *keys: str) -> DataFrame:
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundary_checks = {
        "skips": col("first_offset") - 1 > F.lag("last_offset").over(offset_window),
        "reverses": col("first_time") < F.lag("last_time").over(offset_window),
    }
    return (
        offset_ranges.withColumns(boundary_checks)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            min_by("first_time", "first_offset").alias("first_time"),
            max_by("last_time", "last_offset").alias("last_time"),
            F.sum("messages").alias("messages"),
            (F.sum("gaps") + count_if("skips")).alias("gaps"),
            (F.sum("time_reversals") + count_if("reverses")).alias("time_reversals"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def reconcile(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile reports with events, counting report rows, events and mismatches per report ID.

    The tables are unioned and grouped instead of joined, so duplicates cannot fan out and hot
    report IDs are partially aggregated before the shuffle. City, crime and weapon are only
    compared, so they are shuffled as one composite key, far smaller than three short strings.
    """
    version_cols = [
        "report_id",
        composite_key("city", "crime_description", "weapon_used").alias("details"),
    ]
    report_events = events.filter(col("report_id").isNotNull())
    versions = (
        union_by_name(
            reports.select(*version_cols),
            report_events.select(*version_cols, "received_at"),
        )
        .groupBy("report_id", "details")
        .agg(
            count_if(isnull("received_at")).alias("filed"),
            count("received_at").alias("sent"),
            F.min("received_at").alias("received_at"),
        )
    )
    totals = (
        union_by_name(
            versions, report_events.select("report_id", "source_id").distinct()
        )
        .groupBy("report_id")
        .agg(
            F.sum("filed").alias("report_rows"),
            F.sum("sent").alias("event_count"),
            count("source_id").alias("unique_sources"),
            sum_where(col("filed") == 0, "sent").alias("mismatched_events"),
            F.min("received_at").alias("first_received"),
        )
    )
    status = (
        when(col("event_count") == 0, "never_sent")
        .when(col("report_rows") == 0, "orphan")
        .otherwise("sent")
    )
    return totals.select("report_id", status.alias("status"), *totals.columns[1:])


def source_health(events: DataFrame) -> DataFrame:
    """Report each source's volume, missing data, late and early events, and exact median lag."""
    lag = col("value")
    events_with_lag = events.withColumn("value", arrival_lag_micros())
    source_stats = events_with_lag.groupBy("source_id").agg(
        count("*").alias("event_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        count_if(lag.isNull()).alias("untimed_events"),
        (count("*") - count_if(has_valid_coordinates())).alias("unlocated_events"),
        count_if(lag > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("late_events"),
        count_if(lag < 0).alias("early_events"),
    )
    lag_bucket = floor(signum(lag) * log2(1 + F.abs(lag)))
    medians = exact_medians(events_with_lag, ["source_id"], coarse=lag_bucket).select(
        "source_id", (col("median") / MICROS_PER_SECOND).alias("median_lag_seconds")
    )
    return null_safe_outer_join(["source_id"], source_stats, medians)
