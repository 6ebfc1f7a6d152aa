"""Replay a retained log in caller-defined batches to reproduce or simulate a streaming job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from beatwatch.functions.clock import (
    MICROS_PER_HOUR,
    epoch_micros,
    floor_div,
    from_epoch_micros,
)
from beatwatch.scratch import staging_folder
from beatwatch.sources import files
from beatwatch.sources.topics import FolderTopic
from beatwatch.streaming.job import StreamJob


def log_hour() -> Column:
    """Return ``log_time`` as whole hours since the epoch, for hourly replay."""
    return floor_div(epoch_micros(col("log_time")), MICROS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of a :func:`log_hour`."""
    return from_epoch_micros(hour * MICROS_PER_HOUR)


def replay(job: StreamJob, messages: DataFrame, partition_expr: Column) -> Column:
    """Run a new ``job`` on each ``partition_expr`` partition in order, restarting it each time.

    The log is read once and written to one folder per partition. Each folder is then moved into a
    topic, where the job processes it as a single batch and stops.

    Returns an expression that maps a stored row's ``version`` to its partition value.
    """
    spark = job.spark
    with staging_folder(spark, "replay") as folder:
        topic = FolderTopic(f"{folder}/topic")
        stream = topic.stream(spark)
        messages.withColumn("part", partition_expr).write.parquet(
            f"{folder}/parts", partitionBy="part"
        )
        dir_names = files.list_names(spark, f"{folder}/parts")

        partitions = sorted(int(name.removeprefix("part=")) for name in dir_names)
        for partition in partitions:
            files.move(
                spark,
                f"{folder}/parts/part={partition}",
                f"{topic.folder}/part-{partition}",
            )
            job.catch_up(stream)
    return get(lit(partitions).cast("array<bigint>"), col("version").cast("int"))
