"""Test the hash index against SQL and a Python reference, including bucket splits and hash collisions."""

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from callfirst.llm.exact_dedup import HashIndex
from callfirst.llm.hash_directory import Directory
from callfirst.llm.queries import EXACT_DUPLICATES_SQL, find_exact_duplicates
from callfirst.llm.shared_files import open_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    make_edge_case_documents,
    generate_text,
)
from tests.support import settings


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append(
            (-len(text or ""), nulls_last(doc_id), doc_id)
        )
    return Counter(
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def answers(result_df):
    return Counter(map(tuple, result_df.drop("text_hash").collect()))


def read_snapshot_buckets(snapshot):
    buckets = [bucket for bucket in snapshot.directory.buckets() if bucket.generation]
    return {
        bucket: pq.read_table(open_file(snapshot.file_of(bucket))).to_pylist()
        for bucket in buckets
    }


def test_sample_corpus_matches_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(find_exact_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("hash_bits", [60, 1])
def test_edge_cases_with_and_without_hash_collisions(spark, tmp_path, hash_bits):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=500, hash_bits=hash_bits)
    assert answers(index.insert(make_edge_case_documents(spark))) == brute_force_dedup(
        EDGE_CASE_ROWS
    )


def test_empty_input(spark, tmp_path):
    assert HashIndex(spark, str(tmp_path)).insert(documents(spark, [])).collect() == []


def test_splits_only_overfull_buckets_and_doubles_directory_as_needed():
    directory = Directory.empty(1).split_overfull(
        np.array([5, 5, 5, 0, 1, 1, 1, 1]), capacity=6
    )
    assert [bucket[:2] for bucket in directory.buckets()] == [
        (3, 0),
        (3, 1),
        (2, 1),
        (1, 1),
    ]
    resplit = directory.split_overfull(np.array([5, 5, 5, 0, 2, 2, 2, 2]), capacity=6)
    assert (resplit.depth, len(list(resplit.buckets()))) == (3, 5)


@pytest.mark.usefixtures("large_data_plans")
def test_incremental_inserts_rewrite_only_affected_buckets(spark, tmp_path):
    rows = [(n, generate_text(n % 400 if n % 3 else 0, 12)) for n in range(900)]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=1_000)
    index.insert(documents(spark, rows[:60]))
    first_snapshot = index.snapshot()
    second_results = answers(index.insert(documents(spark, rows[60:])))
    assert second_results == Counter(
        row for row in brute_force_dedup(rows) if row[0] >= 60
    )

    groups_by_bucket = read_snapshot_buckets(second_snapshot := index.snapshot())
    assert second_snapshot.directory.depth > first_snapshot.directory.depth
    assert sum(
        group["group_size"] for groups in groups_by_bucket.values() for group in groups
    ) == len(rows)
    for bucket, groups in groups_by_bucket.items():
        assert all(group["hash"] in bucket.hashes for group in groups)
        assert sum(group["key_bytes"] for group in groups) <= 1_000

    assert index.insert(documents(spark, [(1000, generate_text(0, 12))])).first()[
        :4
    ] == (1000, 0, 303, False)
    assert (
        len(set(read_snapshot_buckets(index.snapshot())) - set(groups_by_bucket)) == 1
    )


def test_bucket_split_across_partitions_preserves_both_halves(spark, tmp_path):
    rows = [(n, generate_text(n, 12)) for n in range(400)]
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        HashIndex(spark, str(tmp_path)).insert(documents(spark, rows))
        small_bucket_index = HashIndex(spark, str(tmp_path), bucket_bytes=400)
        assert {
            row.group_size
            for row in small_bucket_index.insert(documents(spark, rows[:40])).collect()
        } == {2}
    assert small_bucket_index.snapshot().directory.depths.min() >= 5
    assert sum(
        map(len, read_snapshot_buckets(small_bucket_index.snapshot()).values())
    ) == len(rows)


def test_insert_failure_before_commit_leaves_index_unchanged(
    spark, tmp_path, monkeypatch
):
    index = HashIndex(spark, str(tmp_path))
    docs = documents(spark, [(1, "a b")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("callfirst.llm.exact_dedup.write_bytes", lambda *_: 1 / 0)
        index.insert(docs)
    assert index.insert(docs).first()[:4] == (1, 1, 1, True)
