from __future__ import annotations

import os
from base64 import b64decode
from collections import Counter
from dataclasses import replace
from functools import cache
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clerkwork.llm import queries
from clerkwork.llm.alignment import align_tokenizers
from clerkwork.llm.batches import counts_to_bounds
from clerkwork.llm.csr import CsrMatrix
from tests.llm.support import make_df, prose, with_conflicting_columns
from tests.support import assert_rows, read_table_rows

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x1c\x85\xa0\u2003\u3000aé'1.中あ😀\x00",
    "the",
    "'s",
    "<s>",
    "  ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "trailing ",
    " a<|endoftext|> </s> <0x41>",
    "a piece's ▁ space mark cannot be spelled",
    "a" * 300,
    prose(1, 30_000),
    *("".join(Random(n).choices(TEXT_FRAGMENTS, k=n % 40)) for n in range(600)),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "a"),
    (3, "another"),
    (None, "no id"),
]


def files() -> list[str]:
    return [
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in queries.ALIGNMENT_TOKENIZER_FILES
    ]


@cache
def libraries() -> tuple[Tokenizer, dict[int, bytes], SentencePieceProcessor]:
    a_file, b_file = files()
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split, Path(a_file).with_suffix(".tiktoken").read_bytes().splitlines()
    )
    return (
        a_tokenizer,
        {int(rank): b64decode(token) for token, rank in ranks},
        SentencePieceProcessor(b_file),
    )


@cache
def aligned(text: str | None) -> tuple[list[int], list[int], Counter, list[tuple]]:
    """Compute the reference alignment by encoding the whole text with both tokenizers.

    Return both token ID lists, the byte overlap of each pair of token positions, and the
    token positions in each alignment group.
    """
    a_tokenizer, a_bytes_by_id, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    pieces = (
        (b_tokenizer.is_byte(token_id), b_tokenizer.id_to_piece(token_id))
        for token_id in b_ids
    )
    token_bytes = (
        [a_bytes_by_id[token_id] for token_id in a_ids],
        [
            bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode()
            for is_byte, p in pieces
        ],
    )
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return [], [], Counter(), []
    positions_by_byte = list(
        zip(
            *(
                [n for n, token in enumerate(tokens) for _ in token]
                for tokens in token_bytes
            )
        )
    )
    bounds = sorted(
        set.intersection(
            *({0, *accumulate(map(len, tokens))} for tokens in token_bytes)
        )
    )
    groups = [
        tuple(sorted(set(pos)) for pos in zip(*positions_by_byte[i:j]))
        for i, j in zip(bounds, bounds[1:])
    ]
    return a_ids, b_ids, Counter(positions_by_byte), groups


def expected_summaries(rows: list[tuple]) -> list[tuple]:
    alignments = [aligned(text) for _, text in rows]
    pairs_by_doc = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, links, _ in alignments
    ]
    counts = Counter(pair for doc_pairs in pairs_by_doc for pair in set(doc_pairs))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}

    def format_ids(ids: list[int], positions: list[int]) -> str:
        return ",".join(str(ids[n]) for n in positions)

    return [
        (
            doc_id,
            *map(len, (a_ids, b_ids, groups, links)),
            sum(len(i) * len(j) for i, j in groups),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
            ";".join(
                f"{format_ids(a_ids, i)}|{format_ids(b_ids, j)}" for i, j in groups
            ),
        )
        for (doc_id, _), (a_ids, b_ids, links, groups), doc_pairs in zip(
            rows, alignments, pairs_by_doc
        )
    ]


def to_csr(dense: np.ndarray) -> CsrMatrix:
    rows, columns = dense.nonzero()
    return CsrMatrix(
        counts_to_bounds((dense != 0).sum(1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


@pytest.mark.parametrize(
    "shape", [(7, 30, 5), (1, 1, 1), (4, 0, 3), (0, 3, 0)], ids=str
)
def test_sparse_matmul_matches_dense(shape):
    rng, (height, inner_dim, width) = np.random.default_rng(1), shape
    a, b = (rng.integers(-12, 4, (size, inner_dim)).clip(0) for size in (height, width))
    actual = to_csr(a) @ to_csr(b).transposed()
    expected = to_csr(a @ b.T)
    for name in ("bounds", "columns", "values", "width"):
        assert np.array_equal(getattr(actual, name), getattr(expected, name))


def test_query_matches_byte_level_reference(spark, small_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    expected = [
        (
            *sizes,
            best,
            total,
            groups and sha256(groups.encode()).hexdigest(),
            group_links,
        )
        for *sizes, group_links, best, total, groups in expected_summaries(rows)
    ]
    assert_rows(queries.tokenizer_alignment(spark, small_data), expected)


@pytest.mark.parametrize(
    ("by_word", "common_pairs"), [(True, 1), (True, 500), (False, 10**6)]
)
def test_edge_case_summaries_are_independent_of_broadcast_size(
    shuffling_spark, by_word, common_pairs
):
    docs = with_conflicting_columns(
        make_df(shuffling_spark, EDGE_CASE_ROWS), "a_ids", "row", "groups", "n_a"
    )
    alignment = align_tokenizers(docs, *files(), by_word=by_word)
    assert_rows(alignment.summaries(common_pairs), expected_summaries(EDGE_CASE_ROWS))


def test_links_by_overlap_and_by_group(spark):
    alignment = align_tokenizers(make_df(spark, EDGE_CASE_ROWS), *files(), by_word=True)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        a_ids, b_ids, overlaps, groups = aligned(text)
        pairs = (pair for group in groups for pair in product(*group))
        expected += [
            (doc_id, i, j, a_ids[i], b_ids[j], overlaps[i, j]) for i, j in pairs
        ]
    assert_rows(alignment.links(shared_group=True), expected)
    assert_rows(alignment.links(), [link for link in expected if link[-1]])


def test_groups_report_byte_and_token_spans(spark):
    expected, a_bytes_by_id = [], libraries()[1]
    for doc_id, text in EDGE_CASE_ROWS:
        a_ids, b_ids, _, groups = aligned(text)
        offsets = [0, *accumulate(len(a_bytes_by_id[token_id]) for token_id in a_ids)]
        for i, j in groups:
            span = offsets[i[0]], offsets[i[-1] + 1] - offsets[i[0]]
            expected.append(
                (
                    doc_id,
                    *span,
                    i[0],
                    j[0],
                    [a_ids[n] for n in i],
                    [b_ids[n] for n in j],
                )
            )
    alignment = align_tokenizers(make_df(spark, EDGE_CASE_ROWS), *files(), by_word=True)
    assert_rows(alignment.groups(), expected)
    assert_rows(
        replace(alignment, tokens=alignment.tokens.where("doc_id < 2")).groups(), []
    )


def test_invalid_utf8_and_empty_table(spark):
    invalid_df = spark.range(1).selectExpr("id AS doc_id", "string(x'61ff62') AS text")
    assert_rows(align_tokenizers(invalid_df, *files()).summaries(), [(*[0] * 8, "")])
    assert_rows(align_tokenizers(make_df(spark, []), *files()).summaries(), [])
