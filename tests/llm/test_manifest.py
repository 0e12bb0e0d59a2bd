from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace
from hashlib import sha256
from itertools import batched

import pytest

from clerkwork.llm import interval_trees, queries
from clerkwork.llm.interval_trees import compute_root_from_path
from clerkwork.llm.manifest import (
    DEFAULT_FIELDS,
    Manifest,
    build_manifest,
    diff_manifests,
    build_inclusion_proofs,
    find_count_mismatches,
    find_missing_documents,
    verify_documents,
)
from tests.llm.support import make_df, prose, with_conflicting_columns
from tests.support import assert_rows, physical_plan, read_table_rows, measure_task_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDGE_CASE_ROWS = [
    *((n, "hot", "en", n, f"text\n{n}") for n in range(100, 128)),
    (1, None, None, None, None),
    (2, None, "", 0, ""),
    (2, None, "", 0, ""),
    (2, "", "-", 1, "-"),
    (None, "hot", "en", 5, "no id"),
    (None, "hot", "en", 5, "other"),
    (-3, "\uffff", "pl", 4, "żółw"),
    (4, "\U00010000", "en", -1, prose(4, 200_000)),
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's path of left and right siblings per level."""
    paths, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        groups = list(batched(digests, arity))
        for path, position in zip(paths, positions):
            group, offset = groups[position // arity], position % arity
            path.append((group[:offset], group[offset + 1 :]))
        digests, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return digests[0], paths


def build_merkle_proofs(rows: list[tuple], arity: int = 3) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (row, source subtree root, proof path) tuple for each row."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_hash(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        tree([leaf_hash(row) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    root, subroot_paths = tree([subroot for subroot, _ in subtrees], arity)
    return root, [
        (row, subroot, path + subroot_path)
        for source, (subroot, paths), subroot_path in zip(
            sources, subtrees, subroot_paths
        )
        for row, path in zip(rows_by_source[source], paths)
    ]


def expected_audit_rows(
    rows: list[tuple], copy_row: Callable[[tuple], tuple]
) -> Iterator[tuple]:
    root, proofs = build_merkle_proofs(rows)
    for row, subroot, path in proofs:
        node_hash = leaf_hash(copy_row(row))
        for left, right in path:
            node_hash = digest(*left, node_hash, *right)
        proof_hash = digest(
            *(sibling for left, right in path for sibling in left + right)
        )
        yield row[0], leaf_hash(
            row
        ), subroot, root, proof_hash, node_hash, node_hash == root, 1


def test_audit_matches_in_memory_merkle_trees(spark, medium_data):
    def tamper_row(row: tuple) -> tuple:
        return row if row[0] % 7 else (*row[:-1], "changed for the test")

    rows = [
        tuple(map(row.get, DEFAULT_FIELDS))
        for row in read_table_rows(medium_data, "documents")
    ]
    docs, tampered_docs = (
        make_df(spark, data, SCHEMA) for data in (rows, map(tamper_row, rows))
    )
    assert_rows(
        queries.audit_against_manifest(docs, tampered_docs),
        expected_audit_rows(rows, tamper_row),
    )


@pytest.mark.parametrize("arity", [2, 3])
def test_builds_proofs_for_edge_case_rows_across_buckets(
    shuffling_spark, monkeypatch, arity
):
    monkeypatch.setattr(interval_trees, "BUCKET_WIDTH", 4)
    docs = with_conflicting_columns(
        make_df(shuffling_spark, EDGE_CASE_ROWS, SCHEMA), "digest", "start", "tree"
    )
    manifest = build_manifest(docs, arity=arity)
    root, proofs = build_merkle_proofs(EDGE_CASE_ROWS, arity)
    assert manifest.root == root
    proofs_df = build_inclusion_proofs(manifest).withColumn(
        "root", compute_root_from_path("leaf", "proof")
    )
    assert_rows(
        proofs_df, [(*row[:2], leaf_hash(row), *rest, root) for row, *rest in proofs]
    )
    assert "NestedLoop" not in physical_plan(
        proofs_df
    ) and "Cartesian" not in physical_plan(proofs_df)


def test_saved_manifest_detects_modified_added_and_missing_documents(spark, tmp_path):
    build_manifest(make_df(spark, EDGE_CASE_ROWS, SCHEMA)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    # Simulate corruption: move one document to another source, edit one, add two and delete 102.
    modified = [
        (100, "new", *EDGE_CASE_ROWS[0][2:]),
        (*EDGE_CASE_ROWS[1][:-1], "edited"),
    ]
    added = [(7, "hot", "en", 1, "a"), (None, "hot", "en", 1, "a")]
    docs = with_conflicting_columns(
        make_df(spark, [*modified, *added, *EDGE_CASE_ROWS[3:]], SCHEMA),
        "digest",
        "leaf",
    )
    result_df = verify_documents(docs, manifest)
    expected = [
        (row[0], copies, True, True)
        for row, copies in Counter(EDGE_CASE_ROWS[3:]).items()
    ]
    expected += [(row[0], 1, row in modified, False) for row in modified + added]
    assert_rows(
        result_df.selectExpr("doc_id", "copies", "proof IS NOT NULL", "verified"),
        expected,
    )
    assert_rows(
        find_missing_documents(docs, manifest), [(n, "hot") for n in (100, 101, 102)]
    )
    assert build_inclusion_proofs(manifest, among=docs.where("doc_id = 2")).count() == 3


def test_detects_count_mismatches_and_missing_leaf(spark):
    manifest = build_manifest(make_df(spark, EDGE_CASE_ROWS, SCHEMA))
    # Simulate corruption: delete 100, duplicate 101 and drop one of the identical rows with ID 2.
    tampered_docs = make_df(
        spark, [*dict.fromkeys(EDGE_CASE_ROWS[1:]), EDGE_CASE_ROWS[1]], SCHEMA
    )
    mismatches_df = find_count_mismatches(
        with_conflicting_columns(tampered_docs, "digest", "copies"), manifest
    )
    assert_rows(
        mismatches_df, [(100, "hot", 1, 0), (101, "hot", 1, 2), (2, None, 2, 1)]
    )
    assert manifest.is_whole()
    assert not replace(
        manifest, leaves=manifest.leaves.where("NOT doc_id <=> 100")
    ).is_whole()


def expected_changes(old_rows: list[tuple], new_rows: list[tuple]) -> list[tuple]:
    removed, added = (
        Counter(row[:2] for row in (Counter(left) - Counter(right)).elements())
        for left, right in [(old_rows, new_rows), (new_rows, old_rows)]
    )
    return [(*key, removed[key], added[key]) for key in removed | added]


def test_diff_avoids_shuffling_unchanged_subtrees(spark, tmp_path):
    bulk = [(n, "bulk", "en", 1, "a") for n in range(1000, 1900)]
    edited = [(*row[:-1], "b") if row[0] == 1500 else row for row in bulk]
    moved = (101, "other", *EDGE_CASE_ROWS[1][2:])
    appended = (1900, *bulk[0][1:])
    releases = [*bulk, *EDGE_CASE_ROWS], [
        *edited,
        appended,
        moved,
        *dict.fromkeys(EDGE_CASE_ROWS[2:-3]),
    ]
    old, new = (
        build_manifest(make_df(spark, rows, SCHEMA), arity=10) for rows in releases
    )

    def assert_diff(level: int) -> None:
        assert_rows(diff_manifests(old, new, level), expected_changes(*releases))

    assert (
        measure_task_rows(spark, lambda: assert_diff(1), tmp_path).shuffled
        < len(bulk) / 2
    )
    assert_diff(3)
    with pytest.raises(ValueError, match="arity"):
        diff_manifests(old, replace(new, arity=3))


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["empty", "lone"])
def test_empty_and_single_document_corpora(spark, rows):
    docs = make_df(spark, rows, SCHEMA)
    manifest = build_manifest(docs)
    leaf = digest("-----")
    assert manifest.root == (leaf if rows else None)
    expected = [(None, 1, leaf, leaf, [], leaf, leaf, True) for _ in rows]
    assert_rows(verify_documents(docs, manifest), expected)
