"""Test I-Match fingerprints against a reference implementation and check their sensitivity to text edits."""

import math
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from callfirst.llm.imatch import (
    NUM_SIGNATURES,
    LEXICON_THINNING_RATE,
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

TEXTS = [f"the {generate_text(n, 150)}" for n in range(200)]
IDF_RANGE = (math.log(4), math.log(100))


def spark_hash(*parts):
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def plain_code(term):
    term_hash = spark_hash(term.encode())
    draws = (
        spark_hash(struct.pack("<Q", term_hash), struct.pack("<i", n)) / 2**64
        for n in range(NUM_SIGNATURES)
    )
    code = term_hash >> 32 << 32 | sum(
        1 << n for n, draw in enumerate(draws) if draw < LEXICON_THINNING_RATE**n
    )
    return code - (code >> 63 << 64)


def reference_fingerprint(text, lexicon):
    codes = sorted(map(plain_code, set(text.split()) & lexicon))
    subsets = (
        [struct.pack("<q", code) for code in codes if code >> n & 1]
        for n in range(NUM_SIGNATURES)
    )
    return "".join(f"{spark_hash(*subset) if subset else 0:016x}" for subset in subsets)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(TEXTS)), IDF_RANGE)


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("broadcast_terms", [10**6, 0])
def test_fingerprints_match_reference_without_python_udfs(
    spark, lexicon, monkeypatch, broadcast_terms
):
    monkeypatch.setattr("callfirst.llm.imatch.MAX_BROADCAST_TERMS", broadcast_terms)
    doc_frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    expected_terms = {
        term for term, count in doc_frequencies.items() if 2 <= count <= 50
    }
    assert lexicon.size == len(expected_terms)
    result_df = compute_fingerprints(documents(spark, enumerate(TEXTS)), lexicon)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert ("Broadcast" in plan) == bool(broadcast_terms)
    assert sorted(result_df.collect()) == [
        (n, reference_fingerprint(text, expected_terms)) for n, text in enumerate(TEXTS)
    ]


def test_similarity_decreases_as_more_terms_change(spark, lexicon):
    words = TEXTS[0].split()
    variants = [
        " ".join(reversed(words * 2)).upper().replace("THE", "unheardof,"),
        " ".join(words[:-3]),
        " ".join(words[:100]),
        TEXTS[1],
    ]
    pairs_df = documents(spark, enumerate(variants)).withColumn(
        "original", lit(TEXTS[0])
    )
    result_df = compute_fingerprints(
        pairs_df, lexicon, {"a": "text", "b": "original"}
    ).orderBy("doc_id")
    same, close, partial, unrelated = (
        row[0]
        for row in result_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    )
    assert 1 == same > close > partial > unrelated == 0


def test_edge_case_fingerprints_match_only_duplicates(spark):
    docs = make_edge_case_documents(spark)
    result_df = compute_fingerprints(docs, build_lexicon(docs))
    rows = result_df.withColumn(
        "own", fingerprint_similarity(result_df.fingerprint, result_df.fingerprint)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {(len(row.fingerprint), row.own) for row in rows} == {
        (16 * NUM_SIGNATURES, 1)
    }
    assert len({row.fingerprint for row in rows}) == len(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )


def test_empty_input(spark):
    assert (
        compute_fingerprints(
            documents(spark, []), build_lexicon(documents(spark, []))
        ).collect()
        == []
    )
