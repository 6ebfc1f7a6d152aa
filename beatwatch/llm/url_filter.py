"""URL filtering with a blocklist and host/path rules.

Blocklist entries and rules are stored as canonical keys in one blocked Bloom filter. During the
scan, each URL probes it with every key that could match. Only possible hits reach the exact hash
join that removes false positives, so the lists can be far too large to broadcast.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from beatwatch.llm.bloom import BlockedBloomFilter
from beatwatch.llm.findings import materialize_with_join_hint
from beatwatch.llm.spans import let
from beatwatch.scratch import materialize_with_metrics

RULE_SCHEMA = "host string, path string, verdict string"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return _lowercase_host(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, trailing dots and slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    return when(host != "", concat_ws("?", base_url, query))


def apply_url_rules(
    pages: DataFrame, blocklist: DataFrame, rules: DataFrame, **bloom_options
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns for each page's ``url``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest matching rule sets the verdict; ties go to
    the longer host, then to 'block' over 'allow'. If no rule matches, the verdict is 'block' when
    the URL is ``listed``, meaning it has the same canonical form as a ``url`` in ``blocklist``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. A null rule path
    is treated as empty. Rules without a host or verdict and blocklist entries without a host are
    ignored. Duplicate pages are preserved; duplicate rules and blocklist entries have no effect.
    """
    entries, metrics = materialize_with_metrics(
        _build_lookup_entries(blocklist, rules), shapes=collect_set("shape")
    )
    entries = entries.drop("shape")
    keys = pages.select("url", explode(_keys(col("url"), metrics.shapes)).alias("key"))
    hashed_keys = keys.withColumn("key_hash", xxhash64("key"))
    probe_results = BlockedBloomFilter.of(entries, "key_hash", **bloom_options).probe(
        hashed_keys, "key_hash"
    )
    hits = probe_results.filter("possible_hit").join(
        materialize_with_join_hint(entries, if_large="shuffle_hash"), "key"
    )
    url_matches = hits.groupBy(col("url").alias("_judged_url")).agg(
        F.max("precedence").alias("rule"), bool_or(isnull("precedence")).alias("listed")
    )

    is_listed = coalesce("listed", lit(False))
    is_blocked = coalesce("rule.blocks", is_listed)
    return (
        pages.drop("host", "path", "rule", "verdict", "listed")
        .withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .join(
            materialize_with_join_hint(url_matches),
            col("url") == col("_judged_url"),
            "left",
        )
        .withColumn("verdict", when(is_blocked, "block").otherwise("allow"))
        .withColumns({"rule": col("rule.name"), "listed": is_listed})
        .drop("_judged_url")
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def _url_key(url: Column) -> Column:
    """Build the full-URL key. It cannot collide with a rule key, as no host starts with a slash."""
    return concat(lit("//"), canonical_url(url))


def _build_lookup_entries(blocklist: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the distinct lookup keys. Rule keys also have a ``precedence`` and a ``shape``."""
    host = _lowercase_host(col("host"))
    path = coalesce("path", lit(""))
    rule_name = concat(host, path)
    rule_keys = rules.filter(
        (host != "") & col("verdict").isin("allow", "block")
    ).select(
        rule_name.alias("key"),
        struct(
            length(rule_name).alias("length"),
            length(host).alias("host_length"),
            (col("verdict") == "block").alias("blocks"),
            rule_name.alias("name"),
        ).alias("precedence"),
        array(size(split(host, r"\.")), length(path)).alias("shape"),
    )
    url_keys = blocklist.select(_url_key(col("url")).alias("key")).dropna()
    entries = rule_keys.unionByName(url_keys, allowMissingColumns=True).distinct()
    return entries.withColumn("key_hash", xxhash64("key"))


def _keys(url: Column, shapes: list[list[int]]) -> Column:
    """Return the full-URL key and a candidate rule key per shape (host label count, path length)."""
    all_shapes = lit([list(shape) for shape in shapes]).cast("array<array<int>>")

    def build_rule_keys(parts: Column) -> Column:
        def truncate_to_shape(shape: Column) -> Column:
            host_suffix = call_function(
                "substring_index", parts["host"], lit("."), -shape[0]
            )
            return concat(host_suffix, left(parts["path"], shape[1]))

        return array_distinct(transform(all_shapes, truncate_to_shape))

    keys = let(
        struct(url_host(url).alias("host"), url_path(url).alias("path")),
        build_rule_keys,
    )
    return array_compact(array_append(keys, _url_key(url)))
