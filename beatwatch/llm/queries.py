"""Named queries that run the text operators on a data directory, some with reference SQL."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
)

from beatwatch.llm.bpe import encode_documents
from beatwatch.llm.decontamination import find_contamination
from beatwatch.llm.language import fit_language_model, identify_languages
from beatwatch.llm.line_dedup import remove_repeated_lines
from beatwatch.llm.near_duplicates import find_near_duplicates
from beatwatch.llm.passages import remove_repeated_passages
from beatwatch.llm.quality import fit_quality_model, score_quality
from beatwatch.llm.tables import is_held_out, read_table, read_trusted_ids
from beatwatch.llm.token_shards import TokenShards
from beatwatch.scratch import scratch_folder

END_OF_DOCUMENT_ID = 2

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items.

    Returns one row per document: its word count, the number of words covered by a match, and the
    count and SHA-256 of the matched item ids.
    """
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id,
        regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM split, sizes WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenised documents as wavelet-matrix shards and read them back.

    Returns one row per stored document: its start offset and the count and CRC-32 of its token ids.
    """
    shards = TokenShards(spark, scratch_folder(spark, "token-shards"))
    shards.write(read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return shards.documents(packed=True).select(
        "doc_id", "start", _n_packed_ids(), checksum
    )


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in an earlier document.

    Returns one row per document: the remaining text and the counts of removed words and paragraphs.
    """
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents.select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a positive-unlabelled quality classifier.

    Returns one row per document: its held-out flag, score and prediction (1 if score >= 0.5).
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_trusted_ids(spark, data_dir))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the backtracking encoder and decode it again.

    Returns one row per document: its token count and SHA-256 hashes of its ids and decoded text.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, packed=True, decode_again=True).select(
        "doc_id",
        _n_packed_ids(),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85.

    Returns one row per document: its distinct shingle count, the smallest id in its connected
    component, and whether it is the document with that id.
    """
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(documents, shingle_words=3, threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM split
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate windows of three consecutive lines, keeping the first occurrence.

    Returns one row per document: the remaining text and the number of removed lines.
    """
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_lines(documents).select("doc_id", "text", "n_removed_lines")


LINE_DEDUPLICATION_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number,
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER onward AS last,
        [bare, lead(bare, 1) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number FROM (
        FROM windows WHERE last IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
    )
), rebuilt AS (
    SELECT lines.doc_id, count(removed.number) AS n_removed_lines, coalesce(string_agg(
        line, chr(10) ORDER BY lines.number) FILTER (removed.number IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY lines.doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of all documents with a model trained on two thirds of them.

    Returns one row per document: its held-out flag, its primary language and score, and the
    proportions of all its languages.
    """
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        to_json("lang_shares").alias("lang_shares"),
    )


def _n_packed_ids() -> Column:
    return (octet_length("token_ids") / 4).cast("bigint").alias("n_tokens")
