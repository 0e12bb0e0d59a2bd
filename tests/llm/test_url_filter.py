from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from clerkwork.llm import queries
from clerkwork.llm.cascade import BloomCascade
from clerkwork.llm.url_filter import judge_urls
from tests.llm.support import make_df, run_reference_query, with_conflicting_columns
from tests.support import assert_rows, physical_plan

RULE_SCHEMA = "host string, path string, verdict string"


def test_query_matches_reference_sql_without_join_shuffle_or_python_udf(
    spark, medium_data
):
    result = queries.url_filter(spark, medium_data)
    assert_rows(result, run_reference_query("url_filter", medium_data))
    plan = physical_plan(result)
    assert not any(
        node in plan for node in ("Join", "Exchange", "Python", "Arrow", "html")
    )


def test_random_rules_match_brute_force(spark):
    rng = Random(0)

    def random_host_and_path() -> tuple[str, str]:
        labels, path_chars = (
            rng.choices("abc", k=rng.randint(min_len, 4)) for min_len in (1, 0)
        )
        return ".".join(labels), "/" + "".join(path_chars)

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)}
    expected = []
    for host, path in (random_host_and_path() for _ in range(2000)):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        verdict = (
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )
        expected.append((f"http://{host}{path}", host, path, *verdict))
    pages = make_df(spark, [row[:1] for row in expected], "url string")
    rules_df = make_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    assert_rows(judge_urls(pages, rules_df), expected)


def test_edge_case_urls_and_rules(spark):
    rules = [
        *queries.URL_RULES,
        ("Spam.example.org", None, "block"),
        ("twice.example.org", "/", "allow"),
        ("twice.example.org", "/", "block"),
        ("a.org", "/b", "block"),
        ("org", "/bcd", "allow"),
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
    ]
    expected = [
        (
            "a://WWW.Example.com/en/a?b",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#x/y",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("a://net/fr/\nb://com/", "net", "/fr/\nb://com/", "net/fr/", "block"),
        ("http://É.net/es", "É.net", "/es", None, "allow"),
        (
            "http://x.spam.example.org",
            "x.spam.example.org",
            "",
            "spam.example.org",
            "block",
        ),
        (
            "http://twice.example.org/",
            "twice.example.org",
            "/",
            "twice.example.org/",
            "block",
        ),
        ("http://a.org/bcd", "a.org", "/bcd", "a.org/b", "block"),
        (
            f"http://net/es/{'x' * 200_000}",
            "net",
            f"/es/{'x' * 200_000}",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = with_conflicting_columns(
        make_df(spark, [row[:1] for row in expected], "url string"), "host", "key"
    )
    result = judge_urls(pages, make_df(spark, rules, RULE_SCHEMA))
    assert_rows(result, [(row[0], "key", *row[1:]) for row in expected])


def test_empty_tables(spark):
    rules = make_df(spark, queries.URL_RULES, RULE_SCHEMA)
    pages = make_df(spark, [("a://b",)], "url string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert_rows(
        judge_urls(pages, rules.limit(0), "block"), [("a://b", "b", "", None, "block")]
    )


def test_multilevel_bloom_cascade_is_exact_and_compact(spark):
    universe = spark.range(60_000).select(
        "id", F.format_string("site%d", "id").alias("key")
    )
    members = universe.where("id % 30 = 0")
    cascade = BloomCascade.build(members, universe, 60_000)
    assert len(cascade.levels) > 4
    assert sum(len(level.bits) for level in cascade.levels) < 3 * 2000
    assert universe.where(
        cascade.contains(F.col("key")) != (F.col("id") % 30 == 0)
    ).isEmpty()
    with pytest.raises(ValueError, match="too long"):
        BloomCascade.build(members, universe, 60_000, max_bytes=100)
