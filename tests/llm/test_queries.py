"""Test the queries on tables whose content is entirely null or blank."""

from __future__ import annotations

from functools import partial

from clerkwork.llm import queries
from clerkwork.operators.concurrency import run_concurrently
from tests.llm.support import make_df

QUERIES = [
    queries.line_dedup,
    queries.url_filter,
    queries.embedding_dedup,
    queries.sequence_packing,
    queries.toxicity,
    queries.language_model_scores,
    queries.decontamination,
    queries.near_dedup,
    queries.substring_dedup,
    queries.html_extraction,
]


def test_queries_return_one_row_per_blank_input_row(spark, tmp_path):
    texts = [(1, None), (2, ""), (2, ""), (None, " \n")]
    vectors = [(n, None if text is None else [], 1) for n, text in texts]
    pages = [(n, "a://b", text) for n, text in texts]
    tables = {
        "documents": make_df(spark, texts),
        "benchmark": make_df(spark, texts, "item_id long, text string"),
        "labels": make_df(spark, [(1, 0), (2, 1)], "doc_id long, toxic int"),
        "embeddings": make_df(
            spark, vectors, "vec_id long, embedding array<float>, label int"
        ),
        "pages": make_df(spark, pages, "page_id long, url string, html string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    def collect_ids(query) -> list[int]:
        return sorted(row[0] or 0 for row in query(spark, str(tmp_path)).collect())

    actual = run_concurrently(
        spark, *(partial(collect_ids, query) for query in QUERIES)
    )
    assert actual == [[0, 1, 2, 2]] * len(QUERIES)
