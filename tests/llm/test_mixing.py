"""Test hierarchical budget allocation against hand-computed examples and document selection against quotas."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callfirst.llm.mixing import (
    MixtureConfig,
    mix_documents,
    compute_token_quotas,
    select_mixture,
    allocate_budget,
)
from callfirst.llm.queries import STANDARD_MIX, build_source_mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    plain_ids,
    generate_text,
)
from tests.support import group_rows_by, read_rows

LEAF_PATHS = [
    ("web", "en", "a"),
    ("web", "en", "b"),
    ("web", "de", "a"),
    ("books", "en", "c"),
]


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        pytest.param([999, 999, 999, 999], [200, 200, 200, 200], id="no shortage"),
        pytest.param(
            [50, 999, 999, 999], [50, 350, 200, 200], id="a sibling source makes up"
        ),
        pytest.param(
            [50, 100, 999, 999], [50, 100, 450, 200], id="then a sibling language"
        ),
        pytest.param(
            [50, 100, 150, 999], [50, 100, 150, 500], id="then another domain"
        ),
        pytest.param(
            [50, 100, 150, 10], [50, 100, 150, 10], id="the whole tree runs out"
        ),
    ],
)
def test_shortfall_is_reallocated_to_nearest_leaves(supply, expected):
    config = MixtureConfig(weights={"web": 3, "*/en": 2}, tokens=800, max_epochs=1)
    assert (
        list(
            compute_token_quotas(
                dict(zip(LEAF_PATHS, supply, strict=True)), config
            ).values()
        )
        == expected
    )


def test_epochs_increase_leaf_capacity_and_zero_weight_excludes_leaf():
    config = MixtureConfig(
        weights={"*/*/a": 0, "web/de/a": 1}, tokens=1_000, max_epochs=3
    )
    assert list(
        compute_token_quotas(
            dict(zip(LEAF_PATHS, [999, 10, 100, 999], strict=True)), config
        ).values()
    ) == [0, 30, 300, 670]
    with pytest.raises(ValueError, match="finite weights"):
        MixtureConfig(weights={"web": -1})


@settings(deadline=None, database=None)
@given(
    st.integers(0, 500),
    st.lists(
        st.tuples(st.integers(1, 9).map(Fraction), st.integers(0, 200)), min_size=1
    ),
)
def test_allocates_full_budget_proportionally_unless_capped(budget, siblings):
    weights, capacities = zip(*siblings, strict=True)
    shares = allocate_budget(budget, weights, capacities)
    assert sum(shares) == min(budget, sum(capacities))
    share_per_weight = max(
        (share - 1) / weight for share, weight in zip(shares, weights, strict=True)
    )
    for share, (weight, capacity) in zip(shares, siblings, strict=True):
        assert share == capacity or (
            share < capacity and (share + 1) / weight >= share_per_weight
        )


def test_sample_corpus_meets_quotas_and_fills_epochs_in_order(spark, sample_dir):
    token_counts, doc_counts = Counter(), Counter()
    for doc in read_rows(sample_dir, "documents"):
        leaf = (
            STANDARD_MIX.domains.get(doc["source"], "web"),
            doc["lang"],
            doc["source"],
        )
        token_counts[leaf] += len(plain_ids(doc["text"])) + 1
        doc_counts[leaf] += 1
    rows = (
        build_source_mixture(spark, sample_dir)
        .selectExpr("*", "struct(domain, lang, source) AS leaf")
        .collect()
    )
    assert sum(
        row.tokens_taken for row in rows if row.domain == "books"
    ) == pytest.approx(0.3 * token_counts.total(), abs=1)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    rows_by_leaf = group_rows_by(rows, "leaf")
    for leaf, quota in compute_token_quotas(token_counts, STANDARD_MIX).items():
        assert sum(row.tokens_taken for row in rows_by_leaf[leaf]) == quota
        assert sum(row.tokens_taken < row.n_tokens for row in rows_by_leaf[leaf]) <= 1
        docs_per_epoch = Counter(row.epoch for row in rows_by_leaf[leaf])
        assert all(
            docs_per_epoch[epoch] == doc_counts[leaf]
            for epoch in range(max(docs_per_epoch))
        )


@pytest.mark.usefixtures("large_data_plans")
def test_seed_determines_order_and_larger_budget_selects_superset(spark):
    docs = documents(spark, [(n, generate_text(n, 10)) for n in range(200)])
    config = MixtureConfig(tokens=1_000)

    def select_doc_ids(df, **overrides):
        return {
            row.doc_id
            for row in select_mixture(df, replace(config, **overrides)).collect()
        }

    baseline_ids = select_doc_ids(docs)
    assert baseline_ids < select_doc_ids(docs.repartition(3), tokens=2_000)
    assert len(baseline_ids & select_doc_ids(docs, seed=1)) < len(baseline_ids) / 2


def test_two_full_epochs_emit_each_edge_case_row_twice(spark):
    mixed_df = mix_documents(
        make_edge_case_documents(spark), MixtureConfig(tokens=10**9, max_epochs=2)
    )
    assert mixed_df.columns == make_edge_case_documents(spark).columns
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(EDGE_CASE_ROWS * 2)


def test_accepts_empty_input_and_rejects_too_many_leaves(spark, monkeypatch):
    assert mix_documents(documents(spark, []), MixtureConfig()).collect() == []
    monkeypatch.setattr("callfirst.llm.mixing.MAX_LEAVES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        select_mixture(make_edge_case_documents(spark), MixtureConfig())
