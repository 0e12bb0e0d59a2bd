"""URL filtering with allow and block rules on hosts and path prefixes.

Each URL is expanded into a few candidate keys (``host suffix + path prefix``), one per rule shape
(host label count, path length). A Bloom filter cascade built over all candidate keys in the table
gives an exact test for which ones are rules. Pages are therefore classified in a single projection
with no join, shuffle or Python UDF, regardless of rule count or host skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.cascade import BloomCascade
from clerkwork.llm.frames import ascii_lower, preserve_extra_columns
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize_with_count

VERDICTS = ("allow", "block")
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(
        F.regexp_extract(F.nvl(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url_col: str) -> Column:
    """Extract the path, which runs from the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(F.nvl(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


@preserve_extra_columns("url")
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` to each row.

    ``rules`` has columns host, path and verdict (allow or block). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; a null path matches every path. The
    longest rule wins, with ties broken by the longer host. A rule with conflicting verdicts blocks.
    Rules without a host or a valid verdict are ignored. Unmatched URLs get the ``default`` verdict.

    A URL that is null or has no ``://`` gets an empty host and path. Long URLs are not truncated.
    Duplicate rows and extra columns are preserved, and empty input yields empty output.
    ``pages`` is read twice and must return the same URLs each time.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules, rule_count = materialize_with_count(_build_rule_keys(rules))
    shapes = rules.select("labels", "path_length").distinct().take(MAX_RULE_SHAPES + 1)
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            "the rules have too many different lengths; apply them in parts"
        )

    parsed_df = with_columns_once(
        pages, host=extract_host("url"), path=extract_path("url")
    )
    candidates = _candidate_keys(sorted(shapes))
    all_keys = parsed_df.select(F.explode(candidates).alias("key"))
    rule_filter = BloomCascade.build(rules, all_keys, pages.count() * len(shapes))
    block_filter = BloomCascade.build(
        rules.where("verdict = 'block'"), rules, rule_count
    )

    def precedence(key: Column) -> Column:
        host_length = F.length(F.substring_index(key, "/", 1))
        return F.struct(F.length(key), host_length, key.alias("key"))

    longest_match = F.array_max(
        F.transform(F.filter(candidates, rule_filter.contains), precedence)
    )["key"]
    rule = F.col("rule")
    verdict = F.when(rule.isNull(), default).when(block_filter.contains(rule), "block")
    return with_columns_once(parsed_df, rule=longest_match).withColumn(
        "verdict", verdict.otherwise("allow")
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the key, verdict and shape of each valid rule. A key's path starts at its first slash."""
    host = ascii_lower("host")
    path = F.nvl("path", F.lit(""))
    is_valid = (
        host.rlike(r"^[^/]+\z")
        & path.rlike(r"^(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )
    return rules.where(is_valid).select(
        F.concat(host, path).alias("key"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build the row's candidate keys. A URL shorter than a shape yields a shorter, still valid key."""
    label_counts, path_lengths = (
        F.lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)
    )

    def build_key(label_count: Column, path_length: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        return F.concat(host_suffix, F.left("path", path_length))

    return F.array_distinct(F.zip_with(label_counts, path_lengths, build_key))
