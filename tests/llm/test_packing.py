"""Test bin placement against brute-force search and packed sequences against their input tokens."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callfirst.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_lengths,
    pack_sum_of_squares,
)
from callfirst.llm.queries import pack_training_sequences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    plain_ids,
)
from tests.support import group_rows_by, read_rows

CAPACITY = 12
LENGTHS = st.lists(st.integers(1, CAPACITY), min_size=1, max_size=60)


def reference_chunks(text, capacity):
    ids = [*plain_ids(text), 2]
    bounds = [0, *reversed(range(len(ids), 0, -capacity))]
    return [
        (chunk_index, start, tuple(ids[start:stop]))
        for chunk_index, (start, stop) in enumerate(itertools.pairwise(bounds))
    ]


def assert_contiguous_offsets(rows, capacity):
    for sequence in group_rows_by(rows, "sequence_id").values():
        sequence.sort(key=lambda row: row.offset)
        *offsets, total = itertools.accumulate(
            (row.length for row in sequence), initial=0
        )
        assert [row.offset for row in sequence] == offsets and total <= capacity


@settings(deadline=None, database=None)
@given(LENGTHS)
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(bin_loads):
        return sum(
            count**2
            for count in Counter(
                load for load in bin_loads.values() if load < CAPACITY
            ).values()
        )

    bin_loads = Counter()
    for length, chosen_bin in zip(
        lengths, pack_sum_of_squares(np.array(lengths), CAPACITY), strict=True
    ):
        candidates = {
            n: bin_loads + Counter({n: length})
            for n in range(len(bin_loads) + 1)
            if bin_loads[n] + length <= CAPACITY
        }
        bin_loads = candidates[chosen_bin]
        assert sum_of_squares(bin_loads) == min(
            map(sum_of_squares, candidates.values())
        )


@settings(deadline=None, database=None)
@given(LENGTHS)
def test_repacking_never_overfills_or_adds_bins(lengths):
    sorted_lengths = np.sort(lengths)[::-1]
    bins = pack_lengths(sorted_lengths, CAPACITY)
    assert np.bincount(bins, sorted_lengths).max() <= CAPACITY
    assert bins.max() <= pack_sum_of_squares(sorted_lengths, CAPACITY).max()


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    rows = pack_training_sequences(spark, sample_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (doc["doc_id"], chunk_index, start, len(ids))
        for doc in read_rows(sample_dir, "documents")
        for chunk_index, start, ids in reference_chunks(doc["text"], 1024)
    )
    assert_contiguous_offsets(rows, 1024)
    assert len(group_rows_by(rows, "sequence_id")) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


@pytest.mark.usefixtures("large_data_plans")
def test_edge_case_tokens_are_preserved_across_multiple_pools(spark):
    chunks_df = pack_documents(
        make_edge_case_documents(spark), capacity=64, end_id=2, pool_pieces=5
    )
    rows = chunks_df.collect()
    assert_contiguous_offsets(rows, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(chunks_df).collect()
    }
    assert Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in rows
    ) == Counter(
        (doc_id, *chunk)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for chunk in reference_chunks(text, 64)
    )


@pytest.mark.parametrize(
    ("texts", "lengths"), [([], []), (["a a a"], [4]), (["a a a a"], [1, 4])]
)
def test_splits_only_documents_exceeding_capacity(spark, texts, lengths):
    chunks_df = pack_documents(documents(spark, enumerate(texts)), capacity=4, end_id=2)
    assert [row.length for row in sorted(chunks_df.collect())] == lengths
