"""Extract the main text of web pages by diffing neighbouring pages of the same site.

Pages that are adjacent when sorted by URL path usually share a template. The longest common
subsequence (LCS) of their lines is treated as that template and removed. A diff misses boilerplate
that varies between pages, such as ads and comments, and would remove a paragraph quoted by two
articles, so explicit markup overrides the diff in both cases.

Only line hashes are shuffled. Range partitioning by host and path splits a skewed host evenly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clerkwork.llm.batches import Batches, as_bytes, batches_to_rows
from clerkwork.llm.frames import materialize_for_join, preserve_extra_columns, map_rows
from clerkwork.llm.html_lines import ARTICLE_ZONE_BY_PARENT, Line, Zone, extract_lines
from clerkwork.llm.url_filter import extract_host, extract_path
from clerkwork.operators.scratch import materialize

# A neighbour is a near-duplicate if its diff is at most this fraction of the other neighbour's.
DUPLICATE_PAGE_RATIO = 0.1
# Without article markup, it is also a near-duplicate if its diff is within both of these limits.
TRIFLE_SHARE, TRIFLE_BYTES = 0.3, 120
# A zone with less than this fraction of its fallback zone's text is treated as a teaser.
TEASER_RATIO = 0.25

_PAGE_KEY = ["url_hash", "html_hash"]
_ARTICLE_ZONES = set(ARTICLE_ZONE_BY_PARENT.values())
_FALLBACK_ZONES = {
    Zone.WRAPPED_ARTICLE: Zone.UNMARKED,
    Zone.MAIN: Zone.WRAPPED_ARTICLE,
    Zone.MAIN_ARTICLE: Zone.MAIN,
}


@preserve_extra_columns("url", "html")
def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each page's main ``text`` and ``n_shared``, the lines in common with its reference page.

    The text has one line per block, in document order, with character references decoded and
    whitespace collapsed. The reference page is the same-host neighbour with the longer common path
    prefix, excluding near-duplicates. Ties go to the preceding neighbour.

    Extraction relies on markup alone if a page is the only one on its host, or if its URL is null
    or has no host. Null or empty HTML yields empty text, and long HTML is never truncated. Duplicate
    rows are kept and get the same text. Other columns pass through; empty input gives empty output.
    """
    keyed_df = pages.withColumns(
        {"url_hash": F.xxhash64("url"), "html_hash": F.xxhash64("html")}
    )
    outline_udf = F.arrow_udf(
        _build_outlines, "struct<hashes: array<long>, sizes: array<int>, zone: int>"
    )
    outlines_df = (
        keyed_df.withColumn("host", extract_host("url"))
        .where("host <> ''")
        .select(
            "host",
            extract_path("url").alias("path"),
            *_PAGE_KEY,
            outline_udf("html").alias("outline"),
        )
    )
    neighbours_df = _with_neighbours(materialize(outlines_df).distinct())
    shared_df = map_rows(
        neighbours_df,
        _find_shared_lines,
        "url_hash long, html_hash long, shared array<int>",
    )
    output_cols = {
        "text": F.arrow_udf(_extract_main_texts, "string")("html", "shared"),
        "n_shared": F.zeroifnull(F.array_size("shared")),
    }
    return (
        keyed_df.join(materialize_for_join(shared_df), _PAGE_KEY, "left")
        .withColumns(output_cols)
        .drop(*_PAGE_KEY, "shared")
    )


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    return (
        indices
        if left == right
        else [indices[i] for i in _hirschberg_indices(np.array(left), np.array(right))]
    )


def _hirschberg_indices(
    left: np.ndarray, right: np.ndarray, offset: int = 0
) -> Iterator[int]:
    """Yield the LCS indices in ``left`` using Hirschberg's linear-space algorithm (1975)."""
    if np.array_equal(left, right):
        yield from range(offset, offset + len(left))
    elif len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        forward = _lcs_lengths(left[:mid], right)
        backward = _lcs_lengths(left[mid:][::-1], right[::-1])
        split = (forward + backward[::-1]).argmax()
        yield from _hirschberg_indices(left[:mid], right[:split], offset)
        yield from _hirschberg_indices(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value)), out=row[1:]
        )
    return row


def _with_neighbours(outlines_df: DataFrame) -> DataFrame:
    """Attach each page's previous and next page on its host, even across partition boundaries."""
    sort_cols = ["host", "path", *_PAGE_KEY]
    repartitioned_df = outlines_df.repartitionByRange(*sort_cols)
    ranged_df = materialize(
        repartitioned_df.withColumn("range", F.spark_partition_id())
    )
    row = F.struct(*outlines_df.columns)
    boundaries_df = ranged_df.groupBy("range").agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    overlap_df = boundaries_df.selectExpr(
        "stack(2, first, range - 1, last, range + 1) AS (row, range)"
    )
    window = Window.partitionBy("range", "host").orderBy(*sort_cols)
    page = F.struct("path", "outline.*")
    return (
        ranged_df.withColumn("at_home", F.lit(True))
        .union(overlap_df.select("row.*", "range", F.lit(False)))
        .select(
            *_PAGE_KEY,
            page.alias("page"),
            F.array(F.lag(page).over(window), F.lead(page).over(window)).alias(
                "neighbours"
            ),
            "at_home",
        )
        .where("at_home")
        .drop("at_home")
    )


def _find_shared_lines(batches: Batches) -> Iterator[tuple]:
    for *key, page, neighbours in batches_to_rows(batches):
        candidates = []
        for neighbour in filter(None, neighbours):
            shared = longest_common_subsequence(page["hashes"], neighbour["hashes"])
            sizes = page["sizes"]
            diff_bytes = (
                sum(sizes) + sum(neighbour["sizes"]) - 2 * sum(sizes[i] for i in shared)
            )
            candidates.append(
                (
                    len(commonprefix([page["path"], neighbour["path"]])),
                    diff_bytes,
                    shared,
                )
            )
        threshold = DUPLICATE_PAGE_RATIO * max(
            (diff_bytes for _, diff_bytes, _ in candidates), default=0
        )
        if page["zone"] not in _ARTICLE_ZONES:
            threshold = max(
                threshold, min(2 * TRIFLE_SHARE * sum(page["sizes"]), TRIFLE_BYTES)
            )
        non_duplicates = [
            candidate for candidate in candidates if candidate[1] > threshold
        ]
        if non_duplicates and (
            shared := max(non_duplicates, key=lambda candidate: candidate[0])[2]
        ):
            yield *key, shared


def _parse_pages(htmls: pa.Array) -> Iterator[list[Line]]:
    return (extract_lines(html.decode(errors="replace")) for html in as_bytes(htmls))


def _select_main_zone(lines: list[Line]) -> Zone:
    """Return the highest-ranked zone with text, or its fallback zone if it is only a teaser."""
    zone_sizes = Counter()
    for line in lines:
        zone_sizes[line.zone] += len(line.text)
    zone = max([Zone.UNMARKED, *zone_sizes])
    fallback = _FALLBACK_ZONES.get(zone, zone)
    return fallback if zone_sizes[zone] < TEASER_RATIO * zone_sizes[fallback] else zone


def _build_outlines(htmls: pa.Array) -> pa.Array:
    outlines = []
    for lines in _parse_pages(htmls):
        zone, hashes = _select_main_zone(lines), [
            xxh3_64_intdigest(line.text) >> 1 for line in lines
        ]
        outlines.append(
            (hashes, [len(line.text) * (line.zone == zone) for line in lines], zone)
        )
    fields = {
        "hashes": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
        "zone": pa.int32(),
    }
    return pa.array(outlines, pa.struct(fields))


def _extract_main_texts(htmls: pa.Array, shared_lines: pa.Array) -> pa.Array:
    texts = []
    for lines, shared in zip(_parse_pages(htmls), shared_lines.to_pylist()):
        template_indices = {
            i
            for i in shared or ()
            if not (lines[i].prose and lines[i].zone in _ARTICLE_ZONES)
        }
        content_lines = [
            line for i, line in enumerate(lines) if i not in template_indices
        ]
        zone = _select_main_zone(content_lines)
        texts.append(
            b"\n".join(line.text for line in content_lines if line.zone == zone)
        )
    return pa.array(texts, pa.string())
