from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_documents, prose, write_corpus
from tests.support import rows
from tonemill.cluster import create_local_df
from tonemill.llm import queries
from tonemill.llm.packing import (
    best_fit,
    chunk_documents,
    bin_count_lower_bound,
    pack_documents,
    pack_pieces,
)

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


@cache
def fewest_bins(lengths: tuple, capacity: int, room: int = 0) -> int:
    """Return the optimal bin count by trying next-fit packing on every ordering of the lengths."""
    bin_counts = []
    for index, length in enumerate(lengths):
        rest = lengths[:index] + lengths[index + 1 :]
        needs_new_bin = length > room
        bin_counts.append(
            needs_new_bin
            + fewest_bins(
                rest, capacity, (capacity if needs_new_bin else room) - length
            )
        )
    return min(bin_counts, default=0)


def validate_and_count_sequences(packed: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    count = 0
    for _, group in groupby(
        sorted(packed, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        pieces, count = list(group), count + 1
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return count


@settings(deadline=None)
@given(st.integers(1, 30), st.lists(st.integers(0, 1000), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.sort(np.array(raw_lengths) % capacity + 1)[::-1]
    bins = best_fit(lengths, capacity)
    optimum = fewest_bins(tuple(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lengths.sum() / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= optimum
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_best_fit_picks_fullest_bin_with_enough_space():
    assert best_fit(np.array([6, 5, 4, 4, 1]), 10).tolist() == [0, 1, 0, 1, 1]


def test_copies_apart_separates_duplicates_across_exchanges(spark):
    assert best_fit(np.array([5, 5, 4, 4, 1]), 10, "aabbc").tolist() == [0, 1, 1, 0, 0]
    pieces_df = create_local_df(
        spark,
        [(n or None, 0, 0, 5 + n * 7 % 50, n) for n in range(90)] * 3,
        PIECES_SCHEMA,
    )
    packed = pack_pieces(
        pieces_df, 100, partition_pieces=150, copies_apart=True
    ).collect()
    assert len({(row.sequence_id, row.doc_id) for row in packed}) == len(packed) == 270
    assert (
        validate_and_count_sequences(packed, 100)
        <= 1.05 * sum(row.length for row in packed) / 100
    )


def reference_pieces(corpus: list[tuple], encode, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text, _ in corpus:
        token_ids = np.array([*encode(text), 0], "<u4")
        bounds = [0, *range(len(token_ids), 0, -capacity)[::-1]]
        pieces.update(
            (doc_id, n, a, b - a, crc32(token_ids[a:b]))
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        )
    return pieces


def test_query_packs_all_pieces_within_one_sequence_of_lower_bound(
    spark, tmp_path, plain_ids
):
    corpus = edge_case_documents() + [(n, prose(n, 9 * n), "web") for n in range(100)]
    packed = queries.packed_sequences(
        spark, write_corpus(tmp_path, corpus, [])
    ).collect()
    assert Counter(row[:5] for row in packed) == reference_pieces(
        corpus, plain_ids, 2048
    )
    assert (
        validate_and_count_sequences(packed, 2048)
        <= bin_count_lower_bound(np.array([row.length for row in packed]), 2048) + 1
    )


def test_chunking_splits_only_long_documents_with_remainder_first(
    spark, tokenizer_path, plain_ids
):
    corpus = edge_case_documents() + [(n, " a" * n, "web") for n in (62, 63, 64, 127)]
    corpus += [(n, prose(n, n), "web") for n in range(30)]
    packed = pack_pieces(
        chunk_documents(documents(spark, corpus), tokenizer_path, 64, 0), 64, 500
    ).collect()
    assert Counter(row[:5] for row in packed) == reference_pieces(corpus, plain_ids, 64)
    assert (
        validate_and_count_sequences(packed, 64)
        <= 1.01 * sum(row.length for row in packed) / 64
    )


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_path, plain_ids):
    corpus = edge_case_documents() + [(n, prose(n, n), "web") for n in range(40)]
    expected = Counter()
    actual = Counter()
    for doc_id, text, _ in corpus:
        expected.update((doc_id, *token) for token in enumerate([*plain_ids(text), 0]))
    sequences = pack_documents(
        documents(spark, corpus), tokenizer_path, 256, 0
    ).collect()
    for _, token_ids, pieces in sequences:
        assert sum(piece.length for piece in pieces) == len(token_ids) <= 256
        for offset, length, doc_id, start in pieces:
            actual.update(
                (doc_id, *token)
                for token in enumerate(token_ids[offset : offset + length], start)
            )
    assert actual == expected and len(sequences) <= expected.total() // 256 + 2


def test_exchanges_reduce_sequence_count_regardless_of_input_order(spark):
    lengths = np.random.default_rng(1).integers(15, 70, 900).tolist()
    pieces = [(n, 0, 0, length, 0) for n, length in enumerate(lengths)] + [
        (1, 0, 0, 23, 0)
    ] * 450
    baseline = pack_pieces(
        create_local_df(spark, pieces, PIECES_SCHEMA), 100, 40, exchanges=0
    ).collect()
    packed_df, reversed_df = (
        pack_pieces(create_local_df(spark, data, PIECES_SCHEMA), 100, 40)
        for data in (pieces, pieces[::-1])
    )
    assert not all(row.certified for row in baseline)
    assert validate_and_count_sequences(
        packed_df.collect(), 100
    ) < validate_and_count_sequences(baseline, 100)
    assert rows(packed_df) == rows(reversed_df) and [
        row[:5] for row in rows(packed_df)
    ] == sorted(pieces)


def test_empty_input_produces_no_sequences(spark, tokenizer_path):
    assert rows(queries.build_training_sequences(documents(spark, []))) == []
    assert rows(pack_documents(documents(spark, []), tokenizer_path, 64, 0)) == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 0, 11, 0)], PIECES_SCHEMA), 10
        ).collect()
