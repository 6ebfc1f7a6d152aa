"""Benchmark decontamination using a prefix-filtered set similarity join in Spark SQL.

Each window of a benchmark item is a set of positional shingles. A document span that matches
``needed`` of a window's ``n`` shingles must match at least one of any ``n - needed + 1`` of them.
Only that many are joined, choosing the rarest in the corpus; exact matching needs just one. A
joined shingle gives a candidate alignment, which must fit within the document and is then verified
by comparing words.

The corpus is scanned twice: to count shingles and to join them. A size-bounded Bloom filter drops
nearly all shingles during the scan, so only candidates are shuffled, whatever the benchmark size.
"""

from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from beatwatch.llm.bloom import BlockedBloomFilter
from beatwatch.llm.findings import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_texts,
    materialize_with_join_hint,
)
from beatwatch.llm.spans import total_span_length, merge_spans
from beatwatch.scratch import materialize, materialize_with_metrics

# After lowercasing A-Z, a word is a sequence of a-z, digits and non-ASCII characters. Letters and
# digits are listed individually because the JVM then uses a lookup table, 5x faster than ranges.
WORD_PATTERN = rf"[{ascii_lowercase}{digits}\P{{ASCII}}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Find where windows from ``benchmark`` (``item_id``, ``text``) occur in ``documents``.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. It
    matches a document span of the same length that has at least the fraction ``containment`` of
    its shingles at the same offsets; 1 requires an exact word match.

    Returns one row per distinct ``doc_id`` and text, with ``n_words``, the matched word ranges
    ``hit_spans``, their total length ``n_hit``, the sorted matching ``item_ids``, and
    ``contaminated``. Null and empty texts in either table have no words. A null ``doc_id`` is
    treated as a regular id. Items with a null id count towards ``hit_spans`` but are omitted from
    ``item_ids``. Other columns are ignored.
    """
    if not (0 < containment <= 1 and 0 < shingle_words <= window_words):
        raise ValueError(
            "containment must be in (0, 1], and a shingle must fit into a window"
        )
    window_shingles, metrics = materialize_with_metrics(
        _build_window_shingles(benchmark, window_words, shingle_words, containment),
        sizes=collect_set("shingle_size"),
    )
    corpus = _build_corpus_shingles(documents, sorted(metrics.sizes) or [shingle_words])
    prefixes = materialize(
        _select_prefix_shingles(
            window_shingles, _count_corpus_shingles(corpus, window_shingles)
        )
    )
    occurrences = _find_occurrences(corpus, prefixes, window_words)
    return (
        occurrences.groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            merge_spans("start", "end").alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumns(
            {
                "n_hit": total_span_length("hit_spans"),
                "contaminated": F.size("hit_spans") > 0,
            }
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    contaminated = find_contamination(documents, benchmark, **kwargs).filter(
        "contaminated"
    )
    flagged = join_findings(
        documents, contaminated.select(*DOCUMENT_KEY, lit(True).alias("_contaminated"))
    )
    return flagged.filter(isnull("_contaminated")).drop("_contaminated")


def _words() -> Column:
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _hash_shingle(
    words_column: str, position_column: str, max_shingle_size: int
) -> Column:
    """Hash ``shingle_size`` words starting at ``position_column``. Nulls do not affect the hash."""
    return xxhash64(
        *[
            when(
                col("shingle_size") > offset,
                get(words_column, col(position_column) + offset),
            )
            for offset in range(max_shingle_size)
        ]
    )


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per item, distinct ``window``, and ``shingle`` at each ``offset`` in it."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = (
        items.withColumn("start", explode(starts))
        .select("item_id", F.slice("words", col("start"), window_words).alias("window"))
        .distinct()
    )
    threshold = Fraction(containment).limit_denominator(10_000)
    return (
        windows.withColumn("shingle_size", least(F.size("window"), lit(shingle_words)))
        .withColumn("n_shingles", F.size("window") - col("shingle_size") + 1)
        .withColumn(
            "needed",
            ceil(col("n_shingles") * threshold.numerator / threshold.denominator),
        )
        .withColumn("offset", explode(sequence(lit(0), col("n_shingles") - 1)))
        .withColumn("shingle", _hash_shingle("window", "offset", shingle_words))
    )


def _build_corpus_shingles(documents: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return a ``shingle`` per size and ``position``. The position is null if there are no words."""
    positions = select_keyed_texts(documents).select(
        *DOCUMENT_KEY, _words().alias("words")
    )
    positions = positions.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingle_size = explode(lit(list(sizes))) if len(sizes) > 1 else lit(sizes[0])
    shingle = _hash_shingle("words", "position", max(sizes)).alias("shingle")
    positions_with_size = positions.withColumn("shingle_size", shingle_size)
    return positions_with_size.select(*DOCUMENT_KEY, "words", "position", shingle)


def _count_corpus_shingles(corpus: DataFrame, shingles: DataFrame) -> DataFrame:
    """Count corpus occurrences of ``shingles``, plus a few Bloom filter false positives."""
    probed = BlockedBloomFilter.of(shingles, "shingle").probe(
        corpus.select("shingle"), "shingle"
    )
    return (
        probed.filter("possible_hit")
        .groupBy("shingle")
        .agg(count("*").alias("frequency"))
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select enough of each window's rarest shingles to guarantee that every match contains one."""
    sort_key = struct(
        coalesce("frequency", lit(0)).alias("frequency"), "shingle", "offset"
    )
    prefix_length = (col("n_shingles") - col("needed") + 1).cast("int")
    return (
        shingles.join(materialize_with_join_hint(frequencies), "shingle", "left")
        .groupBy("item_id", "window", "shingle_size", "n_shingles", "needed")
        .agg(sort_array(collect_list(sort_key)).alias("ordered"))
        .select("*", inline(F.slice("ordered", 1, prefix_length)))
        .drop("ordered", "frequency")
    )


def _find_occurrences(
    corpus: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return ``start``, ``end`` and ``item_id`` per match. Null rows retain unmatched documents."""
    position = col("position")
    context_start = greatest(position - window_words + 1, lit(0))
    candidates = (
        BlockedBloomFilter.of(prefixes, "shingle")
        .probe(corpus, "shingle")
        .filter(col("possible_hit") | (coalesce(position, lit(0)) == 0))
        .select(
            *DOCUMENT_KEY,
            "position",
            "shingle",
            F.size("words").cast("bigint").alias("n_words"),
            F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
        )
    )
    start = position - col("offset")
    end = start + F.size("window")
    long_enough = col("n_words") >= F.size("window")
    in_bounds = (start >= 0) & (end <= col("n_words"))

    def shingle_matches(offset: Column) -> Column:
        size = col("shingle_size")
        document_shingle = F.slice("context", start - context_start + offset, size)
        return document_shingle == F.slice("window", offset, size)

    n_matching = F.size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches))
    is_match = when(long_enough & in_bounds, n_matching >= col("needed"))
    occurrence = when(
        is_match, struct(start.alias("start"), end.alias("end"), "item_id")
    )
    return (
        candidates.join(materialize_with_join_hint(prefixes), "shingle", "left")
        .select(*DOCUMENT_KEY, "n_words", occurrence.alias("occurrence"))
        .select(*DOCUMENT_KEY, "n_words", "occurrence.*")
    )
