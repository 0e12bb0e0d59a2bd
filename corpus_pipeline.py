"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the retained documents; the last stage returns
the pieces of the packed sequences. ``sf_dir`` is the directory containing the documents, labels and
benchmark tables. Null and empty texts pass every stage and become a single end token, and very long
texts are not truncated. Columns other than the text and its length pass through unchanged, and an
empty input produces an empty output.

    spark-submit corpus_pipeline.py /data/corpus /out/pieces
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.llm.decontamination import mark_contamination
from clerkwork.llm.frames import preserve_extra_columns
from clerkwork.llm.line_dedup import drop_repeated_lines
from clerkwork.llm.near_dedup import drop_near_duplicates
from clerkwork.llm.queries import (
    train_corpus_lexicon,
    read_table,
    pack_training_documents,
)
from clerkwork.llm.toxicity import score_toxicity
from clerkwork.operators.scratch import new_scratch_path, scratch_scope
from clerkwork.session import build_session


@preserve_extra_columns("doc_id", "text")
def _apply_filter_operator(
    docs: DataFrame, operator, *arguments, keep: str = "true"
) -> DataFrame:
    """Apply ``operator``, filter by the ``keep`` predicate and drop the columns it added."""
    return operator(docs, *arguments).where(keep).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labelled documents.

    A score equal to the threshold counts as toxic. Duplicate rows are all kept or all dropped.
    """
    return _apply_filter_operator(
        docs, score_toxicity, train_corpus_lexicon(spark, sf_dir), keep="NOT toxic"
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, keeping them only in the first.

    A document left blank as a result is dropped. Rows that share an id count as one document but
    are not merged.
    """
    cleaned = _apply_filter_operator(
        docs, drop_repeated_lines, keep=r"n_dropped = 0 OR text RLIKE r'\S'"
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle overlap).

    Rows tied for the smallest id are all kept, but exact duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Each row is evaluated on its own text, so duplicate rows are all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_filter_operator(
        docs, mark_contamination, benchmark, keep="NOT contaminated"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens.

    Every row is packed, including duplicates. Ties in length are broken by a hash of id and text.
    """
    return pack_training_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the pieces of the packed sequences.

    Each stage is written as Parquet to a new ``<output>/<stage name>`` directory, after which its
    intermediate tables are deleted. ``output`` defaults to a path in the checkpoint directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.input, options.output)
