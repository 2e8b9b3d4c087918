"""Test GRU gradients against finite differences and language predictions on held-out documents."""

from statistics import fmean

import numpy as np
import pytest

from callfirst.llm import gru
from callfirst.llm.language import LanguageModel, fit_language_model, identify_languages
from callfirst.llm.queries import detect_document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows

# Two synthetic languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {"ba": ("ba", "ké", "lo"), "ab": ("ab", "ék", "ol")}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang, "a")
        for n, lang in enumerate(["ba"] * 60 + ["ab"] * 6)
    ]
    return fit_language_model(documents(spark, rows), updates=150)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float)
        for name, value in gru.init_weights(3, 4, 5, rng).items()
    }
    batch = rng.integers(0, 6, (7, 4))
    labels = np.array([0, 1, 2, 1])
    batch[4:, 1] = batch[1:, 2] = gru.PAD
    _, gradients = gru.compute_loss_and_gradients(weights, batch, labels)
    for name, value in weights.items():
        direction = rng.normal(0, 1e-6, value.shape)
        plus, minus = (
            gru.compute_loss_and_gradients(
                weights | {name: value + sign * direction}, batch, labels
            )
            for sign in (1, -1)
        )
        assert (plus[0] - minus[0]) / 2 == pytest.approx(
            (gradients[name] * direction).sum(), rel=1e-5
        ), name


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = gru.init_weights(2, 4, 4, np.random.default_rng(0))
    batch = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    middle_probs = gru.predict_probabilities(weights, batch)[1, 0]
    assert len(set(middle_probs)) == 3
    padded_probs = gru.predict_probabilities(
        weights, np.vstack([batch, np.full((2, 3), gru.PAD)])
    )
    assert (
        padded_probs[1, 0] == pytest.approx(middle_probs) and not padded_probs[3:].any()
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = detect_document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_prediction_uses_full_text_and_spans_mark_language_switch(
    spark, model, tmp_path
):
    head = generate_text(100, 2_000, SYLLABLES["ba"])
    tail = generate_text(101, 6_000, SYLLABLES["ab"])
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model.json")
    row = identify_languages(
        documents(spark, [(1, f"{head} {tail}")]), loaded_model, with_spans=True
    ).first()
    assert (row.lang_pred, row.score) == ("ab", pytest.approx(0.75, abs=0.05))
    labels = [span.lang for span in row.spans for _ in range(span.start, span.end)]
    assert len(labels) == len(head) + 1 + len(tail)
    assert labels[: len(head)].count("ba") > 0.95 * len(head) and labels[
        len(head) :
    ].count("ab") > 0.95 * len(tail)


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = identify_languages(
        docs, fit_language_model(docs, updates=5), with_spans=True
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (2, 0),
        (3, 0),
        (4, 0),
        (10, 0),
    }


def test_empty_input_for_inference_and_training(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, [(1, "word")]), untrained_model).first()[
        2:
    ] == ("und", 0)
