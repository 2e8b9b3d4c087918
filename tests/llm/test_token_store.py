"""Test lossless round trips and random access for Re-Pair compression and the token store."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from callfirst.llm.queries import round_trip_token_store
from callfirst.llm.re_pair import compress
from callfirst.llm.token_store import read_documents, read_ranges, write_token_store
from callfirst.plans.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    make_edge_case_documents,
    plain_ids,
    generate_text,
)
from tests.support import read_rows


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=200),
    st.integers(2, 4),
    st.data(),
)
def test_any_range_decodes_and_no_frequent_pairs_remain(ids, min_frequency, data):
    grammar = compress(np.array(ids, np.uint32), min_frequency)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(0, len(ids) + 3))
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]
    text = "".join(chr(65 + symbol) for symbol in grammar.symbols)
    assert all(text.count(a + b) < min_frequency for a, b in itertools.pairwise(text))


def test_most_frequent_pair_is_replaced_first():
    grammar = compress(
        np.array([1, 2, 3, 1, 2, 3, 4, 2, 3, 5, 2, 3], np.uint32), min_uses=2
    )
    assert (
        grammar.alphabet[grammar.lefts[0]],
        grammar.alphabet[grammar.rights[0]],
    ) == (2, 3)
    assert grammar.lengths.tolist() == [2, 3]


@pytest.mark.parametrize(
    "ids",
    [np.zeros(100_000, np.uint32), np.tile(np.arange(5_000, dtype=np.uint32), 16)],
)
def test_runs_and_repeated_sequences_compress_to_few_symbols(ids):
    grammar = compress(ids)
    assert len(grammar.symbols) < 30
    assert np.array_equal(grammar.decode(), ids)


def test_sample_corpus_round_trips_in_id_order(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(round_trip_token_store(spark, sample_dir).collect()) == expected


@pytest.mark.usefixtures("large_data_plans")
def test_edge_cases(spark, tmp_path):
    write_token_store(
        make_edge_case_documents(spark),
        f"{tmp_path}/a store",
        end_id=9,
        shard_tokens=100,
    )
    rows = sorted(
        read_documents(spark, f"{tmp_path}/a store").collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=nulls_last
    )
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in rows) == Counter(
        (doc_id, *plain_ids(text), 9) for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_reads_ranges_across_documents_and_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("callfirst.llm.token_store._CELL_TOKENS", 256)
    texts = [generate_text(n, 50) for n in range(60)]
    stream = [token for text in texts for token in (*plain_ids(text), 0)]
    write_token_store(
        documents(spark, enumerate(texts)),
        f"{tmp_path}/store",
        end_id=0,
        shard_tokens=300,
    )
    valid_ranges = [(0, 1), (5, 2000), (-4, 9), (len(stream) - 3, 10**15), (256, 512)]
    ranges_df = create_local_dataframe(
        spark,
        [*valid_ranges, (0, 1), (7, 7), (None, 4), (10**9, 10**10)],
        "start long, stop long",
    )
    actual = [
        (row.start, row.stop, unpack_token_ids(row.ids))
        for row in read_ranges(ranges_df, f"{tmp_path}/store").collect()
    ]
    assert sorted(actual) == sorted(
        (start, stop, stream[max(start, 0) : stop]) for start, stop in valid_ranges
    )


def test_store_uses_under_two_bytes_per_token_and_detects_corruption(spark, tmp_path):
    write_token_store(
        documents(spark, [(1, generate_text(1, 50_000))]), f"{tmp_path}/store", end_id=0
    )
    [data_file] = tmp_path.glob("store/data/*.repair")
    assert data_file.stat().st_size < 1.5 * len(plain_ids(generate_text(1, 50_000)))
    data_file.write_bytes(data_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_documents(spark, f"{tmp_path}/store").collect()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), f"{tmp_path}/store", end_id=0)
    assert read_documents(spark, f"{tmp_path}/store").collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), f"{tmp_path}/store", end_id=0)
