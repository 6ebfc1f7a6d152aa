"""Schemas and readers for the text tables, and the training/held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of training documents with a positive quality label."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")
