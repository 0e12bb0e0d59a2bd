"""Build and verify a Merkle manifest of a corpus, whose root digest covers every document.

Each source has a Merkle tree over its documents, and a top-level tree combines the per-source roots
(subroots). Given the root and a short inclusion proof, anyone can verify that a document belongs to
the corpus and is unmodified, without access to any other document.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.llm.frames import materialize_for_join
from clerkwork.llm.interval_trees import (
    IS_ROOT,
    LABEL_COLUMNS,
    compute_root_from_path,
    build_inner_nodes,
    with_merkle_paths,
)
from clerkwork.llm.layout import with_start_offsets
from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
DIFF_LEVEL = 4

_TOP_TREE_ID = -1
_TABLES = ("leaves", "subroots", "nodes")
_HEADER_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    leaves: DataFrame
    """One row per document: doc_id, source, interval label and digest."""
    subroots: DataFrame
    """One row per source: ``documents`` (count), ``own_tree`` (id), and top-tree label and digest."""
    nodes: DataFrame
    """The inner nodes of all trees."""
    root: str | None
    """The root digest, or None for an empty corpus."""
    fields: Sequence[str]
    arity: int

    def save(self, path: str) -> None:
        """Write to a new directory. The header is written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        header = json.dumps(
            {"root": self.root, "fields": self.fields, "arity": self.arity}
        )
        FileSystem(self.leaves.sparkSession, path).create_text(
            f"{path}/{_HEADER_FILE}", header
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        header = json.loads(FileSystem(spark, path).read_text(f"{path}/{_HEADER_FILE}"))
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES), **header
        )

    def is_whole(self) -> bool:
        """Return whether the root recomputed from the stored leaves matches the stored root.

        Inclusion proofs cannot establish completeness: they remain valid if a document is deleted
        together with its leaf.
        """
        leaves = self.leaves.select("doc_id", "source", "digest")
        return _build_from_digests(leaves, self.fields, self.arity).root == self.root


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.nvl(field, F.lit("-")) for field in length_prefixed)), 256
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS, arity: int = ARITY
) -> Manifest:
    """Build a manifest over the documents' ``fields``. Texts are read once, in full, and never shuffled.

    Within a source, leaves are sorted by doc_id (nulls first), then by digest; duplicate rows each
    get a leaf. Sources are sorted by their UTF-8 bytes (nulls first). A source with one leaf uses
    it as its subroot, and a corpus with one subroot uses it as the root. Null and empty fields hash
    differently. Other columns are ignored, and empty input gives a manifest whose root is None.
    """
    if arity < 2:
        raise ValueError("a node needs room for at least two children")
    digests = docs.select("doc_id", "source", leaf_digest(fields).alias("digest"))
    return _build_from_digests(digests, fields, arity)


def _build_from_digests(
    digests: DataFrame, fields: Sequence[str], arity: int
) -> Manifest:
    leaves = with_start_offsets(
        digests, ["doc_id", "digest"], group="source"
    ).selectExpr(
        *digests.columns,
        *_leaf_label_exprs("group_start", "group_size", "start - group_start"),
    )
    nodes = build_inner_nodes(leaves, arity)

    sources = leaves.where("first = 0").selectExpr(
        "source", "size AS documents", "tree"
    )
    sources = sources.join(_select_roots(leaves, nodes), "tree").withColumnRenamed(
        "tree", "own_tree"
    )
    ranked_sources = with_start_offsets(sources, ["own_tree"])
    label_exprs = _leaf_label_exprs(_TOP_TREE_ID, ranked_sources.count(), "start")
    # Materialize so that Spark cannot constant-fold the tree id out of the join keys.
    subroots = materialize(ranked_sources.selectExpr(*sources.columns, *label_exprs))
    top_nodes = build_inner_nodes(subroots, arity)
    root_row = _select_roots(subroots, top_nodes).first()
    root = None if root_row is None else root_row.digest
    return Manifest(leaves, subroots, nodes.union(top_nodes), root, list(fields), arity)


def _leaf_label_exprs(tree: str | int, size: str | int, rank: str) -> list[str]:
    return [
        f"bigint({value}) AS {name}"
        for name, value in zip(LABEL_COLUMNS, (tree, size, rank, rank))
    ]


def _select_roots(*tables: DataFrame) -> DataFrame:
    return union_all(table.where(IS_ROOT).select("tree", "digest") for table in tables)


def _with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot`` and ``proof``, the Merkle path through both trees, to labelled leaves."""
    subroots = manifest.subroots
    nodes = manifest.nodes
    arity = manifest.arity
    empty_path_expr = "cast(array() AS array<struct<before: array<string>, after: array<string>>>) AS path"
    root_path = subroots.where("first = 0").selectExpr("tree", "size", empty_path_expr)
    subroot_paths = with_merkle_paths(
        subroots, nodes.where(f"tree = {_TOP_TREE_ID}"), root_path, arity
    ).selectExpr("own_tree AS tree", "documents AS size", "digest AS subroot", "path")
    leaf_paths = with_merkle_paths(leaves, nodes, materialize(subroot_paths), arity)
    return leaf_paths.drop(*LABEL_COLUMNS).withColumnRenamed("path", "proof")


def build_inclusion_proofs(
    manifest: Manifest, among: DataFrame | None = None
) -> DataFrame:
    """Return doc_id, source, leaf, subroot and proof for all leaves, or for the doc_ids in ``among``.

    ``interval_trees.compute_root_from_path(leaf, proof)`` reproduces the root.
    """
    leaves = manifest.leaves.withColumnRenamed("digest", "leaf")
    if among is not None:
        leaves = leaves.join(among.select("doc_id"), "doc_id", "semi")
    return _with_proofs(leaves, manifest)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify the current content of documents against a manifest.

    Returns one row per distinct document: doc_id, ``copies`` (its row count), the manifest's
    ``leaf``, ``subroot``, ``proof`` and ``root``, the ``folded_root`` recomputed from the current
    content and that proof, and ``verified``, which is true if the two roots match.

    Each document is matched to the first leaf with its digest, falling back to the first leaf with
    its doc_id. An unmatched document fails verification and has a null leaf and proof. Other
    columns are ignored.
    """
    digest = leaf_digest(manifest.fields).alias("digest")
    doc_digests = docs.groupBy("doc_id", digest).agg(F.count("*").alias("copies"))
    first_leaf = F.min(F.struct(*LABEL_COLUMNS, F.col("digest").alias("leaf"))).alias(
        "entry"
    )
    leaves_by_digest, leaves_by_id = (
        manifest.leaves.groupBy(key).agg(first_leaf) for key in ("digest", "doc_id")
    )
    joined_by_digest = materialize(doc_digests.join(leaves_by_digest, "digest", "left"))
    needs_id_lookup = F.expr("entry IS NULL AND doc_id IS NOT NULL")
    joined_by_id = materialize(
        joined_by_digest.where(needs_id_lookup)
        .drop("entry")
        .join(leaves_by_id, "doc_id", "left")
    )
    doc_leaves = union_all(
        [joined_by_digest.where(~needs_id_lookup), joined_by_id]
    ).select(*doc_digests.columns, "entry.*")

    doc_proofs = _with_proofs(doc_leaves.where("leaf IS NOT NULL"), manifest)
    root = F.lit(manifest.root).cast("string")
    return (
        union_all([doc_proofs, doc_leaves.where("leaf IS NULL")])
        .withColumns(
            {"root": root, "folded_root": compute_root_from_path("digest", "proof")}
        )
        .select("doc_id", "copies", "leaf", "subroot", "proof", "root", "folded_root")
        .withColumn("verified", F.expr("(folded_root = root) IS TRUE"))
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return doc_id and source for manifest leaves whose digest matches no current document."""
    current_digests = docs.select(
        leaf_digest(manifest.fields).alias("digest")
    ).distinct()
    expected_leaves = manifest.leaves.select("doc_id", "source", "digest").distinct()
    return expected_leaves.join(current_digests, "digest", "anti").drop("digest")


def find_count_mismatches(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return documents whose current row count (``copies``) differs from the manifest's (``sealed``).

    There is one row per affected manifest document, with doc_id and source. Only this check detects
    added or removed duplicate rows, since identical rows share a proof. Other columns are ignored.
    """
    digest = leaf_digest(manifest.fields).alias("digest")
    row_count = F.count("*")
    actual_counts = docs.groupBy(digest).agg(row_count.alias("copies"))
    expected_counts = manifest.leaves.groupBy("digest", "doc_id", "source").agg(
        row_count.alias("sealed")
    )
    joined = expected_counts.join(actual_counts, "digest", "left").fillna({"copies": 0})
    return joined.where("copies <> sealed").drop("digest")


def diff_manifests(old: Manifest, new: Manifest, level: int = DIFF_LEVEL) -> DataFrame:
    """Diff two releases of a corpus using only their manifests.

    Returns one row per changed doc_id and source, with the number of leaves ``removed`` and
    ``added``; an edited document has one of each. A move to another source is a removal and an
    addition. Duplicate rows are counted individually, and null ids are aggregated per source.

    Nodes at ``level`` are compared first, and only the leaves under changed nodes are shuffled. An
    edit or append therefore shuffles one subtree, while an insertion shuffles the rest of its
    source because it shifts the ranks. ``level`` does not affect the result.
    """
    if (list(old.fields), old.arity) != (list(new.fields), new.arity):
        raise ValueError("the manifests differ in their fields or their arity")
    if level < 1:
        raise ValueError("the compared level must be above the leaves")
    level_nodes = [
        manifest.nodes.where(f"level = {level} AND tree <> {_TOP_TREE_ID}")
        for manifest in (old, new)
    ]
    changed_nodes = materialize(_diff_key_counts(*level_nodes, "first", "digest"))
    subtree = F.expr(f"first div {old.arity**level}").alias("subtree")

    def select_candidate_leaves(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
        changed_subtrees = nodes.join(
            changed_nodes, ["first", "digest"], "semi"
        ).select("tree", subtree)
        subtree_leaves = leaves.select("*", subtree).join(
            materialize_for_join(changed_subtrees), changed_subtrees.columns, "semi"
        )
        shallow_tree_leaves = leaves.where(F.col("size") <= old.arity ** (level - 1))
        return union_all([subtree_leaves, shallow_tree_leaves])

    candidate_leaves = map(
        select_candidate_leaves, (old.leaves, new.leaves), level_nodes
    )
    return (
        _diff_key_counts(*candidate_leaves, "doc_id", "source", "digest")
        .groupBy("doc_id", "source")
        .agg(
            F.expr("sum(greatest(-surplus, 0)) AS removed"),
            F.expr("sum(greatest(surplus, 0)) AS added"),
        )
    )


def _diff_key_counts(old: DataFrame, new: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys whose row count changed, with the new count minus the old as ``surplus``."""
    deltas = old.selectExpr(*key_cols, "-1 AS sign").union(
        new.selectExpr(*key_cols, "1")
    )
    return (
        deltas.groupBy(*key_cols)
        .agg(F.sum("sign").alias("surplus"))
        .where("surplus <> 0")
    )
