"""Tests for merging word or line spans."""

from pyspark.sql.functions import explode, lit, sequence

from beatwatch.llm.spans import total_span_length, merge_spans
from tests.llm import corpus


def test_merges_overlapping_adjacent_and_duplicate_spans(spark):
    int_max = 2**31 - 1
    spans = [
        (0, 9),
        (2, 4),
        (9, 11),
        (12, 13),
        (20, 25),
        (22, 30),
        (int_max - 5, int_max),
        (None, None),
    ]
    rows = [*[(1, *span) for span in spans], (2, None, None)]
    repeated = corpus.frame(spark, "doc_id int, start int, end int", rows).withColumn(
        "repeat", explode(sequence(lit(1), lit(100_000)))
    )
    merged = repeated.groupBy("doc_id").agg(merge_spans("start", "end").alias("spans"))
    assert corpus.collect_by_doc_id(
        merged.withColumn("size", total_span_length("spans")), "spans", "size"
    ) == [
        ([(0, 11), (12, 13), (20, 30), (int_max - 5, int_max)], 27),
        ([], 0),
    ]
