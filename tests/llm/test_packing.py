import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from wickline.llm import tokenizing
from wickline.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)


def tokenizer_file(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_round_trip(pieces, rows, capacity=2048, name="word_bpe_49k.json"):
    """Assert that pieces reconstruct each row's token IDs and are packed contiguously. Return the sequence lengths."""
    rebuilt_ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(rebuilt_ids[piece.doc_id, piece.row_id]),
            len(piece.ids),
        )
        rebuilt_ids[piece.doc_id, piece.row_id] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(rebuilt_ids[piece[:2]]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    expected = Counter(
        (row[0], *ids, 1)
        for row, ids in zip(rows, token_ids([row[1] for row in rows], name))
    )
    assert (
        Counter((doc_id, *ids) for (doc_id, _), ids in rebuilt_ids.items()) == expected
    )
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.integers(1, 20), max_size=40))
@settings(deadline=None, database=None)
def test_first_fit_decreasing_matches_linear_search(lengths):
    bins, offsets = first_fit_decreasing(np.array(lengths, int), 20)
    bin_loads = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        expected_bin = next(
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + lengths[i] <= 20
        )
        assert (bins[i], offsets[i]) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += lengths[i]


@pytest.mark.parametrize("cached_ids", [0, 3000, 10**6])
def test_cached_word_encoding_matches_full_text_encoding_for_any_cache_size(
    monkeypatch, cached_ids
):
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", cached_ids)
    encoder = tokenizing.WordEncoder(tokenizer_file().read_text())
    rng = Random(4)
    fragments = [
        *"aBΣİß月😀1.,'   \n\t\xa0\x1c\x85\u0301\u2003",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)),
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == token_ids(texts)


def test_packing_is_dense_and_independent_of_partitioning(spark):
    rows = [(n, prose(n, int(Random(n).expovariate(1 / 60)))) for n in range(1500)]
    docs = documents(spark, rows)
    pieces, repartitioned_pieces = (
        sorted(
            pack_documents(
                docs.repartition(n), tokenizer_file(), 1, 256, True, group_bytes=200_000
            ).collect()
        )
        for n in (1, 3)
    )
    sequence_lengths = assert_round_trip(pieces, rows, 256)
    assert (
        pieces == repartitioned_pieces
        and len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 2
    )
    assert sequence_lengths.total() > 0.98 * 256 * len(sequence_lengths)
    assert all(
        piece.length == piece.doc_tokens for piece in pieces if piece.doc_tokens <= 256
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts_and_rejects_word_cache(
    spark,
):
    rows = [(1, "One  two\nthree"), (2, None)]
    name = "byte_bpe_50k.json"
    assert_round_trip(
        pack_documents(documents(spark, rows), tokenizer_file(name), 1).collect(),
        rows,
        name=name,
    )
    with pytest.raises(ValueError, match="white space"):
        pack_documents(
            documents(spark, rows), tokenizer_file(name), 1, cache_words=True
        )


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    docs = documents(spark, [(1, "a a a a a"), (2, ""), (3, "a a a")])
    sequences = sorted(
        assemble_sequences(
            pack_documents(docs, tokenizer_file(), 1, 8), pad_id=7
        ).collect()
    )
    [[a_id]] = token_ids(["a"])
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.lengths) for row in sequences
    ]
    assert actual == [
        ([a_id, a_id, a_id, a_id, a_id, 1, 1, 7], [6, 1]),
        ([a_id, a_id, a_id, 1], [4]),
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-3], (None, "other"), (908, "other")]
    docs = with_clashing_columns(documents(spark, rows))
    assert_round_trip(
        pack_documents(docs, tokenizer_file(), 1, cache_words=True).collect(), rows
    )
    assert pack_documents(docs.limit(0), tokenizer_file(), 1).count() == 0
