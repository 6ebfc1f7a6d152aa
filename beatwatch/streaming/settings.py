"""Spark SQL configuration for streaming queries."""

from pyspark.sql import SparkSession

from beatwatch.session import is_local

_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state off-heap, with changelog checkpointing to upload only each batch's changes.
_ROCKSDB_SETTINGS = {
    f"{_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local file system Hadoop already writes checksums, and Spark's default checkpoint file
# manager spawns several processes per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    f"{_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
    f"{_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def query_settings(
    spark: SparkSession, output_mode: str, large_state: bool
) -> dict[str, str]:
    """Return a query's required settings, plus tuning defaults for keys the session has not set."""
    defaults = {
        f"{_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if large_state:
        defaults |= _ROCKSDB_SETTINGS
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        defaults |= {
            **_LOCAL_CHECKPOINT_SETTINGS,
            "spark.sql.shuffle.partitions": str(cores),
        }
    return {
        **{
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
        # To support chained stateful operators, Spark drops late rows using the previous batch's
        # watermark. Our queries have a single stateful operator and use the current watermark.
        f"{_CONF_PREFIX}.statefulOperator.allowMultiple": "false",
        # Only append-mode queries can emit rows in a no-data micro-batch.
        f"{_CONF_PREFIX}.noDataMicroBatches.enabled": str(
            output_mode == "append"
        ).lower(),
    }
