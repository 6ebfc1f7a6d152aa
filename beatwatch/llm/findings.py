"""Helpers for joining corpus-level findings back to their source documents.

Findings are keyed by document id and text hash. Duplicate rows therefore share one result, and
different texts stay distinct even when their ids are equal or null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from beatwatch.llm.bloom import BlockedBloomFilter
from beatwatch.operators.joins import size_in_bytes
from beatwatch.scratch import materialize, materialize_with_metrics

DOCUMENT_KEY = ("doc_id", "text_hash")

# Kept low because a hash table is several times larger than its rows, and a job holds several.
BROADCAST_LIMIT_BYTES = 8 * 2**20


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the document key columns and the text."""
    return documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def materialize_with_join_hint(rows: DataFrame, if_large: str = "merge") -> DataFrame:
    """Materialize ``rows`` and add a size-based hint for joining them to a larger table.

    Small inputs are broadcast. Larger ones use a shuffle join, in which adaptive query execution
    (AQE) splits skewed keys across tasks.
    """
    rows, metrics = materialize_with_metrics(rows, size=size_in_bytes())
    return rows.hint("broadcast" if metrics.size <= BROADCAST_LIMIT_BYTES else if_large)


def bloom_filtered_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Perform a null-safe inner join, optimised for when few of ``rows`` have a match.

    A size-bounded Bloom filter prunes unmatched rows before the shuffle, so ``lookup`` can scale
    with the corpus. Adaptive query execution splits skewed keys across tasks.
    """
    lookup = materialize(lookup)
    key_hash = xxhash64(*keys).alias("key_hash")
    bloom = BlockedBloomFilter.of(lookup.select(key_hash), "key_hash")
    candidates = bloom.probe(rows.select("*", key_hash), "key_hash").filter(
        "possible_hit"
    )
    key_aliases = {key: f"wanted_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    renamed_lookup = lookup.withColumnsRenamed(key_aliases).hint("merge")
    return (
        candidates.select(*rows.columns)
        .join(renamed_lookup, join_condition)
        .drop(*key_aliases.values())
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``findings`` onto ``documents``; null where unmatched."""
    findings = materialize_with_join_hint(findings).withColumnsRenamed(
        {key: f"found_{key}" for key in DOCUMENT_KEY}
    )
    finding_doc_id = findings["found_doc_id"]
    finding_hash = findings["found_text_hash"]
    documents = documents.drop(*findings.drop(finding_doc_id, finding_hash).columns)
    join_condition = documents["doc_id"].eqNullSafe(finding_doc_id) & (
        xxhash64(documents["text"]) == finding_hash
    )
    return documents.join(findings, join_condition, "left").drop(
        finding_doc_id, finding_hash
    )
