"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH bucket are compared by their odd sketches and grouped into
   candidate clusters. No text has been shuffled at this point.
3. Each candidate's text is fetched once, and its matches are verified on the full shingle sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from beatwatch.llm.batches import with_arrow_columns
from beatwatch.llm.findings import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_texts,
    materialize_with_join_hint,
)
from beatwatch.llm.linking import find_components_within_groups
from beatwatch.llm.minhash import SIGNATURE_SCHEMA, MinHasher
from beatwatch.scratch import materialize, materialize_with_metrics


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    samples: int = 256,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with ``doc_id``, ``text_hash``, ``n_shingles`` (the shingle set
    size), ``component_id`` (the smallest ``doc_id`` in its connected component) and ``kept``
    (whether ``doc_id`` equals ``component_id``). There are no false positive matches. A pair
    exactly at the threshold is missed with probability at most ``miss_rate``.

    A text shorter than ``shingle_words`` forms a single shingle. A text that is null or has no
    words has no shingles and matches nothing. A null ``doc_id`` sorts last. All rows that share
    their component's smallest id are marked as kept. Other columns are ignored.
    """
    hasher = MinHasher.tuned(shingle_words, threshold, samples, miss_rate)
    components = assign_similarity_components(select_keyed_texts(documents), hasher)
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Return the original rows that :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    decisions = (
        find_near_duplicates(documents, **settings)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    decisions = decisions.filter(~col("kept") | (col("count") > 1))
    decisions, metrics = materialize_with_metrics(decisions, repeats=count_if("kept"))
    flagged_df = join_findings(
        documents, decisions.select(*DOCUMENT_KEY, col("kept").alias("_keep_one"))
    )
    deduplicated_df = flagged_df.filter(isnull("_keep_one"))
    if metrics.repeats:
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("_keep_one").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.drop("_keep_one")


def assign_similarity_components(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Cluster ``texts`` by similarity, replacing ``text`` with ``n_shingles`` and ``component_id``.

    Each row is a document or part of one, with ``doc_id``, ``text`` and ``text_hash``. Any other
    columns are passed through and should be small. ``component_id`` is the smallest ``doc_id`` in
    the row's component.
    """
    signatures = with_arrow_columns(
        texts, "text", hasher.sign, SIGNATURE_SCHEMA, keep_column=False
    )
    signatures = materialize(
        signatures.withColumn("node", monotonically_increasing_id())
    )
    has_words = col("n_shingles") > 0
    duplicate_sets = (
        signatures.filter(has_words)
        .groupBy("set_digest")
        .agg(F.min("node").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    signatures = signatures.join(
        materialize_with_join_hint(duplicate_sets), "set_digest", "left"
    )
    representative = coalesce("original", "node")
    distinct_sets = signatures.filter(has_words & (representative == col("node")))

    def with_texts(nodes: DataFrame) -> DataFrame:
        keyed_nodes = distinct_sets.select(*DOCUMENT_KEY, "node").join(
            materialize_with_join_hint(nodes), "node"
        )
        matched_texts = join_findings(
            texts.select("doc_id", "text"), keyed_nodes
        ).filter(isnotnull("node"))
        return matched_texts.drop("doc_id").distinct()

    def prefilter(members: DataFrame) -> DataFrame:
        return _filter_candidates(
            members, with_texts(members.select("node").distinct()), hasher
        )

    candidate_clusters = find_components_within_groups(
        _find_bucket_collisions(distinct_sets), hasher.sketch_test, prefilter
    )
    candidates = with_texts(candidate_clusters)
    candidates = candidates.withColumnsRenamed(
        {"component": "group", "text": "payload"}
    )
    verified_clusters = find_components_within_groups(
        candidates, hasher.exact_test, prefilter
    )

    assignments = signatures.withColumn("node", representative).join(
        materialize_with_join_hint(verified_clusters), "node", "left"
    )
    passthrough_columns = texts.drop("text").columns
    assignments = materialize(
        assignments.select(
            *passthrough_columns,
            "n_shingles",
            coalesce("component", "original").alias("class")
        )
    )
    singletons = assignments.filter(isnull("class"))
    clustered_df = assignments.filter(isnotnull("class"))
    component_ids = materialize_with_join_hint(
        clustered_df.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    )
    singletons = singletons.withColumn("component_id", col("doc_id"))
    return singletons.unionByName(clustered_df.join(component_ids, "class")).drop(
        "class"
    )


def _filter_candidates(
    members: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the members that could meet the threshold within their group, with their ``oddity``.

    ``oddity`` counts a member's shingles that occur in no other row of ``texts``. This gives an
    upper bound on Jaccard similarity: those shingles cannot be in any intersection, and any other
    member adds at least the group's minimum ``oddity`` to the union.
    """
    shingles_df = with_arrow_columns(
        texts, "text", hasher.shingles, "shingles array<bigint>", keep_column=False
    )
    unique_counts = (
        shingles_df.withColumn("size", size("shingles"))
        .select("node", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *[F.min(name).alias(name) for name in ("node", "size")]
        )
        .filter(col("holders") == 1)
        .groupBy("node", "size")
        .agg(count("*").alias("oddity"))
    )
    members = members.join(
        materialize_with_join_hint(unique_counts), "node", "left"
    ).fillna(0, ["size", "oddity"])
    min_unique_counts = materialize_with_join_hint(
        members.groupBy("group").agg(F.min("oddity").alias("fewest"))
    )
    max_intersection = col("size") - col("oddity")
    min_union = col("size") + col("fewest")
    numerator, denominator = hasher.threshold.as_integer_ratio()
    return members.join(min_unique_counts, "group").filter(
        max_intersection * denominator >= min_union * numerator
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the sketches in each LSH bucket that has more than one member.

    Near-duplicates collide in most bands, so buckets with identical members are deduplicated.
    """
    bucket_entries = signatures.select("node", explode("bands").alias("group"))
    shared_buckets = (
        bucket_entries.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .filter(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = materialize_with_join_hint(
        bucket_entries.join(materialize_with_join_hint(shared_buckets), "group")
    )
    return signatures.select("node", col("sketch").alias("payload")).join(
        members, "node"
    )
