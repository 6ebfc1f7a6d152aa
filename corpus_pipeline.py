"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, data_dir)``. All but the last return the columns of ``documents``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from beatwatch.llm.bpe import encode_documents
from beatwatch.llm.decontamination import drop_contaminated
from beatwatch.llm.line_dedup import remove_repeated_lines
from beatwatch.llm.near_duplicates import drop_near_duplicates
from beatwatch.llm.quality import fit_quality_model, score_quality
from beatwatch.llm.tables import read_table, read_trusted_ids
from beatwatch.scratch import scratch_folder
from beatwatch.session import build_session
from beatwatch.sources.files import ManagedPaths

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5, including those with null text or no words."""
    model = fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    return (
        score_quality(docs.select(*COLUMNS), model)
        .filter(col("score") >= 0.5)
        .select(*COLUMNS)
    )


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified documents. Other rows, including null texts, are unchanged.
    """
    is_unchanged = col("n_removed_lines") == 0
    return (
        remove_repeated_lines(docs.select(*COLUMNS))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates that share 80% of their five-word shingles, keeping the lowest ID."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``. ``round_trips`` flags whether decoding restores the text."""
    return encode_documents(docs.select(*COLUMNS), decode_again=True).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return one row of token IDs per retained document.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and deleted once the
    next stage has consumed it.
    """
    docs = read_table(spark, data_dir, "documents")
    stage_paths = ManagedPaths(spark)
    for index, (name, stage) in enumerate(STAGES):
        output_df = stage(spark, docs, data_dir)
        folder = scratch_folder(spark, name)
        output_df.write.parquet(folder)
        stage_paths.add(index, [folder])
        stage_paths.remove_all_but({index})
        docs = spark.read.schema(output_df.schema).parquet(folder)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
