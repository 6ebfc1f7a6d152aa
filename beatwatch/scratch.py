"""Working space that outlives an executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from beatwatch.session import is_local
from beatwatch.sources.files import ManagedPaths


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="beatwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a :func:`scratch_folder` and delete it on exit."""
    folder = scratch_folder(spark, purpose)
    managed_paths = ManagedPaths(spark)
    managed_paths.add(0, [folder])
    try:
        yield folder
    finally:
        managed_paths.remove([folder])


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to compute them once and truncate their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Run :func:`materialize` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = materialize(rows.observe(observation, *metric_columns))
    return checkpointed, Row(**observation.get)
