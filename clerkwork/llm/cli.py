"""Releasing a corpus from the command line: ``python -m clerkwork.llm JOB INPUT OUTPUT [options]``.

INPUT is a Parquet table of documents, and OUTPUT a new folder. A job prints its totals as one line
of JSON. The exit code is 3 if a copy is not intact.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.llm.alignment import align_tokenizers
from clerkwork.llm.manifest import (
    Manifest,
    build_manifest,
    diff_manifests,
    find_count_mismatches,
    verify_documents,
)
from clerkwork.llm.mixing import MAX_REPEATS, mix_sources
from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.scratch import scratch_scope
from clerkwork.session import build_session

EXIT_VERIFICATION_FAILED = 3


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(docs: DataFrame, output: str, weights: str, **options: int | None) -> dict:
    """Mix the sources into shuffled ``shards`` and write per-source targets to ``sources``."""
    reader = docs.sparkSession.read.schema("source string, weight double")
    mixture = mix_sources(
        docs, reader.csv(weights, header=True, mode="FAILFAST"), **options
    )
    mixture.write_shards(docs, f"{output}/shards")
    mixture.sources.write.parquet(f"{output}/sources")
    totals = mixture.draws.agg(
        F.count_distinct("shard"), F.zeroifnull(F.sum("block_length"))
    )
    return dict(zip(("shards", "words"), totals.first()))


def seal(docs: DataFrame, output: str, previous: str | None) -> dict:
    """Build and save the document manifest, and report the root hash to publish."""
    previous_manifest = Manifest.load(docs.sparkSession, previous) if previous else None
    manifest = build_manifest(docs)
    metrics = {"root": manifest.root, "documents": manifest.leaves.count()}
    if previous_manifest is not None:
        changes = _write_and_reload(
            diff_manifests(previous_manifest, manifest), f"{output}/changes"
        )
        sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("removed", "added"))
        metrics |= changes.agg(*sums).first().asDict()
    manifest.save(output)
    return metrics


def verify(docs: DataFrame, output: str, manifest: str, root: str | None) -> dict:
    """Check a copy against a manifest and write its ``unverified`` and ``miscounted`` documents."""
    expected = Manifest.load(docs.sparkSession, manifest)
    expected = replace(expected, root=root or expected.root)
    failures = {
        "unverified": verify_documents(docs, expected)
        .where("NOT verified")
        .drop("proof"),
        "miscounted": find_count_mismatches(docs, expected),
    }
    counts = {
        name: _write_and_reload(df, f"{output}/{name}").count()
        for name, df in failures.items()
    }
    manifest_valid = expected.is_whole()
    return counts | {
        "whole_manifest": manifest_valid,
        "intact": manifest_valid and not any(counts.values()),
    }


def align(
    docs: DataFrame, output: str, tokenizers: Sequence[str], by_word: bool
) -> dict:
    """Write counts of overlapping token ``pairs``; the ``best`` pairs map the vocabularies."""
    pairs = _write_and_reload(
        align_tokenizers(docs, *tokenizers, by_word).pair_counts(), f"{output}/pairs"
    )
    return dict(
        zip(("pairs", "best"), pairs.agg(F.count("*"), F.count_if("best")).first())
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m clerkwork.llm", description=__doc__)
    commands = parser.add_subparsers(required=True)
    parsers = {}
    for job in (mix, seal, verify, align):
        parsers[job] = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        parsers[job].add_argument("input")
        parsers[job].add_argument("output")
        parsers[job].set_defaults(job=job)
    parsers[mix].add_argument(
        "--weights", required=True, help="CSV with the header source,weight"
    )
    parsers[mix].add_argument(
        "--total-words", type=int, help="by default as many as the input has"
    )
    parsers[mix].add_argument("--max-repeats", type=int, default=MAX_REPEATS)
    parsers[mix].add_argument("--seed", type=int, default=0)
    parsers[seal].add_argument(
        "--previous", help="an earlier manifest, to list the changes since"
    )
    parsers[verify].add_argument("--manifest", required=True, help="the output of seal")
    parsers[verify].add_argument(
        "--root", help="the published root; by default the manifest's own"
    )
    parsers[align].add_argument(
        "--tokenizers", required=True, nargs=2, metavar=("FROM", "TO")
    )
    parsers[align].add_argument(
        "--by-word", action="store_true", help="encode each word only once"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, input_path, output = (options.pop(name) for name in ("job", "input", "output"))
    spark = spark or build_session(f"corpus-{job.__name__}")
    if FileSystem(spark, output).has_entries(output):
        parser.error(f"{output} is not empty")
    with scratch_scope(spark):
        metrics = job(spark.read.parquet(input_path), output, **options)
    print(json.dumps(metrics))
    return 0 if metrics.get("intact", True) else EXIT_VERIFICATION_FAILED
