"""Synthetic test documents and pure-Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatwatch.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n\n",
    "one",
    "Two words",
    "12 345 !?",
    "ÉCOLE Straße İstanbul 東京 🚔 a\u00a0b\u2003 c\u3000\n d\u0085 e",
    "nul\x00 and \x1c separators\x1f  here ",
    "it's <|endoftext|> they'll<|endoftext|>'ve  \n\n  indented",
]

# Column names that operators add or use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    words position start end line group node count first class high low band key score rule host
    path verdict listed kept text_hash token_ids decoded features trusted sketch contaminated
    possible_hit lang_pred removed_lines n_removed_lines n_removed_words component_id found_doc_id
    odd.name
""".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words, varied enough that no sequence repeats by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bdfgklmnprstaeiou", k=6)) for _ in range(n_words)]


def replace_random_words(
    words: Sequence[str], seed: int, n_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_replacements`` random positions replaced."""
    result = list(words)
    positions = random.Random(seed).sample(range(len(words)), n_replacements)
    for position, word in zip(positions, generate_words(10**6 + seed, n_replacements)):
        result[position] = word
    return result


def table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, repartitioned so that groups span multiple partitions."""
    return spark.createDataFrame(table(schema, rows), schema).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that each conflicting column appears once and only those in ``overwritten`` change."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert rows
    for row in rows:
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            overwritten
        )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: plain values for one column, tuples for several."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    values = [tuple(row[name] for name in columns) for row in rows]
    return values if len(columns) > 1 else [value for (value,) in values]


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write the text tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(schema, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_connected_components(
    texts: Sequence[str | None], size: int, threshold: str
) -> list[int]:
    """Label each text with the lowest index in its component, by all-pairs Jaccard similarity."""
    shingles, labels = [shingle_set(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and (n_shared := len(shingles[a] & shingles[b])):
            if n_shared >= Fraction(threshold) * len(shingles[a] | shingles[b]):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels


def split_words(text: str) -> list[str]:
    return re.findall(r"\S+", text, re.ASCII)
