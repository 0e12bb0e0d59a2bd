from __future__ import annotations

import corpus_pipeline
from tests.llm.support import make_df, prose, with_conflicting_columns
from tests.llm.test_packing import token_ids
from tests.support import assert_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    boilerplate = "\nSubscribe to our newsletter today"
    body = prose(2, 200)
    # The insults are synthetic test data.
    rows = [
        (1, body + " idiot moron" * 5),
        (2, body + boilerplate),
        (3, body + " the end" + boilerplate),
        *[(4, prose(4, 60_000) + boilerplate)] * 2,
        (5, f"{prose(5, 50)} {prose(9, 10)}"),
        (9, boilerplate),
        (6, None),
        (7, ""),
        (None, prose(8, 30)),
    ]
    docs = make_df(
        spark, [(*row, None) for row in rows], "doc_id long, text string, n_chars long"
    )
    extra_columns = ("toxic", "score", "n_lines", "kept", "contaminated", "length")
    tables = {
        "documents": with_conflicting_columns(docs, *extra_columns),
        "labels": make_df(spark, [], "doc_id long, toxic int"),
        "benchmark": make_df(spark, [(1, prose(9, 30))], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    retained_rows = [rows[1], (4, prose(4, 60_000)), *rows[-3:]]
    cleaned_df = spark.read.parquet(f"{tmp_path}/out/decontamination")
    assert cleaned_df.columns == tables["documents"].columns
    expected = [
        (doc_id, text, None if text is None else len(text), *extra_columns)
        for doc_id, text in retained_rows
    ]
    assert_rows(cleaned_df, expected)
    token_counts = {
        doc_id: len(ids) for doc_id, ids in token_ids(retained_rows).items()
    }
    assert_rows(packed_df.groupBy("doc_id").sum("length"), token_counts.items())


def test_every_stage_handles_empty_table(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_data)
        assert result.isEmpty() and (name == "packing" or result.dtypes == docs.dtypes)
