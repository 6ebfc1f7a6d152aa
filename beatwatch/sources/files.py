"""Utilities for Hadoop-compatible file systems (HDFS, object stores, local disks)."""

from pyspark.sql import SparkSession


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since one Py4J call per entry is slow for large listings.
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = (
        _jvm_class(spark, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined.split("\0") if path)
    return sorted(name for name in names if not name.startswith((".", "_")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. HDFS rejects lookups of paths nested under a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = _resolve(spark, source)
    if not fs.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class ManagedPaths:
    """Tracks the paths created by this run, by label, and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, list[str]] = {}

    def add(self, label: int, paths: list[str]) -> None:
        """Track newly created paths under ``label``."""
        self._paths[label] = paths

    def remove_all_but(self, labels: set[int]) -> None:
        """Delete all tracked paths whose label is not in ``labels``."""
        for label in self._paths.keys() - labels:
            self.remove(self._paths[label])
            del self._paths[label]

    def remove(self, paths: list[str]) -> None:
        """Delete each of ``paths`` that is tracked or inside a tracked directory."""
        prefixes = tuple(
            f"{path}/" for tracked in self._paths.values() for path in tracked
        )
        for path in paths:
            if f"{path}/".startswith(prefixes):
                fs, hadoop_path = _resolve(self._spark, path)
                fs.delete(hadoop_path, True)
