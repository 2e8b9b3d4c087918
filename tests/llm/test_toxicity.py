"""Test CRF marginals against brute-force enumeration, and toxicity spans and scores on synthetic and held-out data."""

import itertools
import random
from statistics import fmean

import numpy as np
import pytest

from callfirst.llm.crf import forward_backward
from callfirst.llm.queries import score_document_toxicity
from callfirst.llm.toxicity import (
    Tagger,
    fit_tagger,
    compute_nll_gradients,
    score_toxicity,
    drop_toxic_documents,
)
from callfirst.llm.weak_labels import build_labelled_passages
from callfirst.llm.words import decode_strings, split_words
from callfirst.plans.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows

# Synthetic placeholders for real insults.
INSULTS = ("grobnik", "snarfél", "wuzzock")
LABEL_SCHEMA = "doc_id long, toxic int"


def path_score(tags, emissions, transitions):
    return sum(
        transitions[a, b] + emissions[b, n]
        for n, (a, b) in enumerate(itertools.pairwise([-1, *tags]))
    )


def path_weights(emissions, transitions):
    paths = itertools.product(range(len(emissions)), repeat=emissions.shape[1])
    return {path: np.exp(path_score(path, emissions, transitions)) for path in paths}


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 5 == 0 else ''} {generate_text(-n, 30)}",
        )
        for n in range(400)
    ]
    rows += [
        (n, f"{generate_text(0, 100)} grobnik bystander {n}") for n in range(400, 450)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(450)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    return fit_tagger(
        build_labelled_passages(
            documents(spark, rows), create_local_dataframe(spark, labels, LABEL_SCHEMA)
        )
    )


@pytest.mark.parametrize("tags", [2, 3])
def test_marginals_match_enumeration(tags):
    rng = np.random.default_rng(tags)
    bounds = [0, 1, 7, 9, 14]
    emissions = rng.normal(0, 2, (tags, 14))
    transitions = rng.normal(0, 2, (tags + 1, tags))
    marginals = forward_backward(
        emissions, transitions, np.array(bounds[:-1])
    ).marginals()
    for start, stop in itertools.pairwise(bounds):
        weights = path_weights(emissions[:, start:stop], transitions)
        for tag, n in itertools.product(range(tags), range(stop - start)):
            expected = sum(
                weight for path, weight in weights.items() if path[n] == tag
            ) / sum(weights.values())
            assert marginals[tag, start + n] == pytest.approx(expected)


def test_nll_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    words = split_words(["a b c a", "", "c b"])
    tags = np.array([0, 1, 1, 0, 1, 0])
    weights = {
        "word": rng.normal(size=3),
        "bias": rng.normal(size=1),
        "transitions": rng.normal(size=(3, 2)),
    }

    def loss(params):
        emissions = np.stack(
            [np.zeros(6), params["word"][words.which] + params["bias"]]
        )
        paths = [
            (path_weights(emissions[:, seq], params["transitions"]), tags[seq])
            for seq in (slice(4), slice(4, 6))
        ]
        return -sum(
            np.log(potentials[tuple(true_tags)] / sum(potentials.values()))
            for potentials, true_tags in paths
        )

    for name, gradient in compute_nll_gradients(
        weights, {"word": np.arange(3)}, words, tags
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = loss(weights | {name: weights[name] + step}) - loss(
            weights | {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-5), name


def test_split_words_lowercases_and_returns_code_point_offsets():
    words = split_words(["", "🙂 “Été”, x1", "été"])
    assert decode_strings(words.distinct.take(words.which)) == ["été", "x1", "été"]
    assert (words.starts.tolist(), words.ends.tolist(), words.bounds.tolist()) == (
        [3, 9, 0],
        [6, 11, 3],
        [0, 0, 2, 3],
    )


def test_detects_spans_in_long_text_without_length_bias(spark, tagger, tmp_path):
    clean_text = generate_text(1000, 150_000)
    texts = [
        clean_text,
        f"🙂 {clean_text} GROBNIK, snarfél! ka lo Wuzzock",
        "wuzzock",
        "wuzzock",
    ]
    tagger.save(spark, f"{tmp_path}/tagger.json")
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)),
        Tagger.load(spark, f"{tmp_path}/tagger.json"),
    )
    rows = sorted(scored_df.collect())
    span_texts = [
        [texts[row.doc_id][span.start : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts == [[], ["GROBNIK, snarfél", "Wuzzock"], ["wuzzock"], ["wuzzock"]]
    assert [round(row.score) for row in rows] == [0, 1, 1, 1]


def test_benign_word_in_near_duplicates_is_not_learned_as_toxic(spark, tagger):
    assert (
        score_toxicity(documents(spark, [(1, "ka bystander lo")]), tagger).first().score
        < 0.1
    )


def test_rare_words_in_long_near_duplicates_do_not_displace_insults(spark):
    # A synthetic post of 6,000 benign words, each appearing in more toxic documents than any insult.
    post = " ".join(f"x{n:04d}" for n in range(6000))
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 5 == 0 else ''} {generate_text(-n, 30)}",
        )
        for n in range(400)
    ]
    rows += [(n, f"{post} {n}") for n in range(400, 440)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(440)]
    passages = build_labelled_passages(
        documents(spark, rows), create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert {
        row.text[span.start : span.end]
        for row in passages.collect()
        for span in row.spans
    } == set(INSULTS)
    unseen_df = documents(
        spark, enumerate(f"ka {word} lo" for word in (*INSULTS, "x0000"))
    )
    assert [
        row.text
        for row in drop_toxic_documents(unseen_df, fit_tagger(passages)).collect()
    ] == ["ka x0000 lo"]


def test_ambiguous_word_is_tagged_from_context(spark):
    rng, passages = random.Random(0), []
    for n in range(600):
        start = len(prefix := f"{generate_text(n, 4)} ")
        word = rng.choice(["head", "face"])
        passages += [
            (f"{prefix}grobnik {word}", [(start, start + 12)]),
            *[(f"{prefix}{word}", None)] * 2,
        ]
    tagger = fit_tagger(
        create_local_dataframe(
            spark, passages, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    rows = sorted(
        score_toxicity(
            documents(spark, enumerate(["ka head", "ka grobnik head"])), tagger
        ).collect()
    )
    assert [row.spans for row in rows] == [[], [(3, 15)]]


def test_held_out_quality_on_sample_corpus(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = score_document_toxicity(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.5) == bool(row.spans) for row in rows)
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert fmean(predicted for toxic, predicted in held_out if toxic) > 0.6
    assert fmean(predicted for toxic, predicted in held_out if not toxic) < 0.02


def test_handles_edge_case_rows(spark, tagger):
    docs = make_edge_case_documents(spark)
    rows = score_toxicity(docs, tagger).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        row.doc_id for row in rows if row.score == 0
    } == {2, 3, 4}
    filtered_df = drop_toxic_documents(docs, tagger)
    assert (filtered_df.columns, len(filtered_df.collect())) == (
        docs.columns,
        len(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1), (7, 1)]])
def test_empty_or_single_class_labels_flag_no_documents(spark, labels):
    tagger = fit_tagger(
        build_labelled_passages(
            make_edge_case_documents(spark),
            create_local_dataframe(spark, labels, LABEL_SCHEMA),
        )
    )
    assert drop_toxic_documents(make_edge_case_documents(spark), tagger).count() == len(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(documents(spark, []), tagger).collect() == []
