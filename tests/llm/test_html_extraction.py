from __future__ import annotations

import random
import re
from functools import cache
from html import unescape
from os.path import commonprefix

import pytest

from clerkwork.llm import queries
from clerkwork.llm.html_extraction import longest_common_subsequence, extract_main_text
from clerkwork.llm.html_lines import Zone, extract_lines
from tests.llm.support import make_df, prose, with_conflicting_columns, split_words
from tests.support import assert_rows, read_table_rows

PAGE_SCHEMA = "url string, html string"


def test_longest_common_subsequence_matches_reference():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return max(
            lcs_length(a[1:], b),
            lcs_length(a, b[1:]),
            (a[0] == b[0]) + lcs_length(a[1:], b[1:]),
        )

    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(6), k=rng.randrange(14)) for _ in range(2))
        indices, right_iter = longest_common_subsequence(left, right), iter(right)
        assert indices == sorted(set(indices)) and all(
            left[n] in right_iter for n in indices
        )
        assert len(indices) == lcs_length(tuple(left), tuple(right))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<P>a <b>b</b>c\n\t d<br>e<p>1 < 2 &amp;lt; &#x41;",
            ["a bc d", "e", "1 < 2 &lt; A"],
        ),
        ('<script>"</p>x"</SCRIPT><!-- <p>x --><a title="a>b">y</a><style>x', ["y"]),
        ('<p class="ad">x<p>a<span class="share-bar">x</span> b<p hidden>x', ["a b"]),
        (
            "<header>x</header><nav><p>x</nav><div id=comments>x</div><form>x</form>a",
            ["a"],
        ),
        ("<form>x<main>a<nav>x</nav></main></form>", ["a"]),
        (
            '<div class="page has-sidebar">a<aside>x</aside></i></div><svg/>b<a href="',
            ["a", "b"],
        ),
        (
            "<b>" * 50_000 + "</i>" * 50_000 + f"&#{'9' * 5000};" + "<a " * 50_000,
            ["\ufffd"],
        ),
    ],
    ids=range(7),
)
def test_extracts_lines_outside_boilerplate(html, expected):
    assert [
        line.text.decode() for line in extract_lines(html) if line.zone > Zone.WRAPPER
    ] == expected


def test_query_extracts_article_text(spark, medium_data):
    expected = []
    for page in read_table_rows(medium_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(split_words(unescape(block))) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.html_extraction(spark, medium_data).drop("n_shared"), expected)


def test_page_diff_removes_templates_without_semantic_markup(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = []
    for host in ("a.test", "b.test"):
        for section in range(10):
            for page in range(2):
                article = [prose(len(rows), 9), prose(1000 + len(rows), 30)]
                lines = [
                    f"Welcome to {host}",
                    article[0],
                    f"Part {section}",
                    article[1],
                    "Imprint",
                ]
                html = "".join(f"<div>{line}</div>" for line in lines)
                rows.append(
                    (f"http://{host}/s{section}/{page}", html, "\n".join(article), 3)
                )
    assert_rows(
        extract_main_text(make_df(session, [row[:2] for row in rows], PAGE_SCHEMA)),
        rows,
    )


def test_preserves_article_with_common_markup_patterns(spark):
    body = prose(1, 30)
    menu = "<ul><li>Home<li>News</ul><p>We use biscuits"
    single_page_cases = {
        "<form>Search<article><p>Story": "Story",
        '<div class="layout sidebar-left"><article><p>Story': "Story",
        '<div class="post category-social"><p>Story': "Story",
        "<main><p>Story</main><article><p>A longer teaser</article>": "Story",
        f"<main><p>{body}</p><article>Teaser</article></main>": body,
        f'<p>{body}</p><div class="sidebar"><article>Teaser</article></div>': body,
        '<p>The <span class="share-price">12.5</span> close': "The 12.5 close",
        '<article>Story</article><article class="comments">First!</article>': "Story",
        '<p>Story</p><div id="comments"><article>A longer comment</article></div>': "Story",
    }
    rows = [
        (f"http://{n}.test/", *page) for n, page in enumerate(single_page_cases.items())
    ]
    for n in (1, 2):
        rows.append(
            (f"http://a.test/{n}", f"<p>{body}<p>{n} views", f"{body}\n{n} views")
        )
        rows.append(
            (f"http://b.test/{n}", f"<main>{menu}<p>{prose(n, 9)}</main>", prose(n, 9))
        )
    pages = make_df(spark, [row[:2] for row in rows], PAGE_SCHEMA)
    assert_rows(extract_main_text(pages).drop("n_shared"), rows)


def test_page_pairing_and_line_removal_match_brute_force(spark):
    rng, pages = random.Random(1), {}
    for page_index in range(150):
        lines = [prose(n, 3) for n in sorted(rng.sample(range(12), 6))]
        lines.insert(rng.randrange(7), prose(100 + page_index, 40))
        pages[rng.choice("xyz"), "".join(rng.choices("ab/", k=6))] = lines
    expected = []
    for (host, path), lines in pages.items():
        paths = sorted(other for other_host, other in pages if other_host == host)
        neighbors = [
            other for other in paths if abs(paths.index(other) - paths.index(path)) == 1
        ]
        neighbor_lines = pages[
            host, max(neighbors, key=lambda other: len(commonprefix([path, other])))
        ]
        unique_lines = [line for line in lines if line not in neighbor_lines]
        expected.append(
            (
                f"http://{host}/{path}",
                "<br>".join(lines),
                "\n".join(unique_lines),
                7 - len(unique_lines),
            )
        )
    assert_rows(
        extract_main_text(make_df(spark, [row[:2] for row in expected], PAGE_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_edge_case_rows(request, session):
    spark = request.getfixturevalue(session)
    render_article = "<article><p>{}<p>A saying<div>Print this</div></article>".format
    expected = [
        ("http://a.test/1", render_article("one"), "one\nA saying", 2),
        ("http://a.test/2", render_article("two"), "two\nA saying", 2),
        *[("http://b.test/1", "<p>Menu<p>copied", "copied", 1)] * 2,
        ("http://b.test/1?print", "<p>Menu<p>copied", "copied", 1),
        ("http://b.test/0", "<p>Menu<p>first", "first", 1),
        (
            "http://b.test/2",
            "<p>Menu<p>" + "long " * 100_000,
            " ".join(["long"] * 100_000),
            1,
        ),
        ("http://c.test/", "<p>Menu<p>alone", "Menu\nalone", 0),
        (None, "<p>Menu<nav>x</nav>", "Menu", 0),
        ("nowhere", "<p>Menu", "Menu", 0),
        ("http://d.test/1", None, "", 0),
        ("http://d.test/2", "", "", 0),
    ]
    pages = with_conflicting_columns(
        make_df(spark, [row[:2] for row in expected], PAGE_SCHEMA), "shared", "text"
    )
    assert_rows(
        extract_main_text(pages), [(*row[:2], "shared", *row[2:]) for row in expected]
    )


def test_empty_table(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []
