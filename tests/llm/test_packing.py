from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from clerkwork.llm import queries
from clerkwork.llm.differencing import partition_by_differencing, fit
from clerkwork.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import make_df, prose, with_conflicting_columns
from tests.support import assert_rows, read_table_rows


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(rows, name=queries.TOKENIZER_FILE):
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def sequence_loads(pieces):
    loads = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == loads[piece.sequence_id] and piece.length > 0
        loads[piece.sequence_id] += piece.length
    return list(loads.values())


def test_differencing_on_textbook_example():
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        16,
        14,
    ]
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        11,
        11,
        8,
    ]


def test_differencing_matches_naive_partition_merging():
    rng = random.Random(1)
    for _ in range(200):
        sizes, num_bins = rng.sample(
            range(1, 10**9), rng.randint(1, 30)
        ), rng.randint(2, 6)
        partitions = [[size, *[0] * (num_bins - 1)] for size in sizes]
        while len(partitions) > 1:
            *partitions, left, right = sorted(
                partitions, key=lambda loads: loads[0] - loads[-1]
            )
            partitions.append(
                sorted(map(sum, zip(left, reversed(right))), reverse=True)
            )
        assert [load for load, _ in partition_by_differencing(sizes, num_bins)] == list(
            filter(None, partitions[0])
        )


def test_fit_adds_bins_until_all_items_fit():
    assert len(fit([6, 6, 6, 6, 6], 10)) == 5
    rng = random.Random(0)
    for _ in range(200):
        sizes = [rng.randint(1, 50) for _ in range(rng.randrange(60))]
        bins = fit(sizes, 50)
        assert sorted(n for _, members in bins for n in members) == list(
            range(len(sizes))
        )
        assert all(
            load == sum(sizes[n] for n in members) <= 50 for load, members in bins
        )


def test_query_packs_all_tokens_with_little_padding(spark, medium_data):
    ids = token_ids(
        (r["doc_id"], r["text"]) for r in read_table_rows(medium_data, "documents")
    )
    pieces = queries.sequence_packing(spark, medium_data).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        piece_tokens = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == crc32(np.array(piece_tokens, "<u4").tobytes())
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    loads = sequence_loads(pieces)
    assert max(loads) == 2048 and np.mean(loads) > 0.99 * 2048


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip(spark, name):
    texts = [
        None,
        "",
        " \n",
        "It's e\u0301 \u0301 ΟΔΟΣ a\u00a0b\x1cc<|endoftext|>😀",
        "x" * 5000,
    ]
    rows = list(enumerate([*texts, prose(0, 50_000), *["one two three " * 12] * 40]))
    options = {"end_id": 1, "capacity": 64, "by_word": name == queries.TOKENIZER_FILE}
    docs = with_conflicting_columns(make_df(spark, rows), "pool", "offset")
    packed = pack_documents(docs, tokenizer_file(name), pool_documents=20, **options)
    pieces = packed.orderBy("start").collect()
    assert max(sequence_loads(pieces)) == 64
    sequences = {}
    for row in assemble_sequences(packed, pad_id=7, capacity=64).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        num_tokens = sum(row.lengths)
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (64 - num_tokens)
        )
        sequences[row.sequence_id] = ids
    restored = defaultdict(list)
    for p in pieces:
        restored[p.doc_id] += sequences[p.sequence_id][p.offset : p.offset + p.length]
    assert restored == token_ids(rows, name)
    repacked = pack_documents(
        docs.repartition(7), tokenizer_file(name), pool_documents=20, **options
    )
    assert_rows(repacked, pieces)


def test_duplicate_rows_over_half_capacity_are_packed_tightly(spark):
    docs = make_df(spark, [(None, "a " * 1099)] * 100)
    pieces = queries.pack_training_documents(docs).collect()
    loads = sequence_loads(pieces)
    assert {piece.doc_id for piece in pieces} == {None}
    assert (sum(loads), len(loads), max(loads)) == (110_000, 54, 2048)


def test_empty_table(spark):
    assert queries.pack_training_documents(make_df(spark, [])).collect() == []
