"""Queries that run each corpus operator with its production settings on a directory of tables.

Where an operator returns full texts or token ids, its query returns their digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.llm.alignment import align_tokenizers
from clerkwork.llm.decontamination import mark_contamination
from clerkwork.llm.embedding_dedup import find_embedding_duplicates
from clerkwork.llm.html_extraction import extract_main_text
from clerkwork.llm.interval_trees import flatten_siblings
from clerkwork.llm.language_model import score_documents, train_language_model
from clerkwork.llm.layout import with_start_offsets
from clerkwork.llm.lexicon import Lexicon
from clerkwork.llm.line_dedup import drop_repeated_lines
from clerkwork.llm.manifest import build_manifest, verify_documents
from clerkwork.llm.mixing import mix_sources
from clerkwork.llm.near_dedup import find_near_duplicates
from clerkwork.llm.packing import pack_documents
from clerkwork.llm.shingles import JaccardSimilarity
from clerkwork.llm.substring_dedup import remove_repeated_spans
from clerkwork.llm.toxicity import learn_lexicon, score_toxicity
from clerkwork.llm.url_filter import judge_urls

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 1
NUM_FOLDS = 5


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _kept_text_digest(text: Column | str) -> Column:
    return F.sha2(F.nvl(text, F.lit("")), 256).alias("kept_sha256")


def _is_held_out(fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines with three or more copies, keeping them only in the latest document."""
    cleaned = drop_repeated_lines(_read_texts(spark, sf_dir), keep="last")
    return cleaned.select("doc_id", "n_lines", "n_dropped", _kept_text_digest("text"))


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).drop("url")


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and cluster duplicate embeddings within each label, at a cosine threshold of 0.98."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_path, end_id=END_OF_DOCUMENT, by_word=True)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_training_documents(_read_texts(spark, sf_dir)).drop("ids")


def train_corpus_lexicon(spark: SparkSession, sf_dir: str) -> Lexicon:
    """Train a lexicon on the labelled documents, holding out fold 0."""
    labels = read_table(spark, sf_dir, "labels").where(~_is_held_out(0))
    return learn_lexicon(_read_texts(spark, sf_dir), labels)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. Held-out labels are excluded from training."""
    scored = score_toxicity(
        _read_texts(spark, sf_dir), train_corpus_lexicon(spark, sf_dir)
    )
    predicted = F.col("toxic").cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(0).alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained with fold 1 held out."""
    docs = _read_texts(spark, sf_dir)
    model = train_language_model(docs.where(~_is_held_out(1)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    marked = mark_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their word bigrams."""
    clusters = find_near_duplicates(
        _read_texts(spark, sf_dir), JaccardSimilarity(shingle_words=2)
    )
    return clusters.drop("text_hash")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove each document's 13-word spans that also occur in an earlier document."""
    cleaned = remove_repeated_spans(_read_texts(spark, sf_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _kept_text_digest(normalized_text)
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared")


def audit_against_manifest(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify each replica document against the manifest of ``docs``, returning proof and result."""
    results = verify_documents(replica, build_manifest(docs))
    proof_digest = F.sha2(F.array_join(flatten_siblings("proof"), ""), 256).alias(
        "proof_sha256"
    )
    return results.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest,
        "folded_root",
        "verified",
        "copies",
    )


def tokenizer_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(base_dir, name) for name in ALIGNMENT_TOKENIZER_FILES)
    summaries = align_tokenizers(
        _read_texts(spark, sf_dir), *paths, by_word=True
    ).summaries()
    digest = F.expr("if(n_a = 0, '', sha2(groups, 256)) AS groups_sha256")
    summary_cols = summaries.drop("groups", "n_group_links").columns
    return summaries.select(*summary_cols, digest, "n_group_links")


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document, with sorted sources weighted 1, 2, 3, 1, ..."""
    docs = read_table(spark, sf_dir, "documents")
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    ranked = with_start_offsets(sources, ["is_null", "source"])
    return mix_sources(
        docs, ranked.selectExpr("source", "start % 3 + 1 AS weight")
    ).usage()
