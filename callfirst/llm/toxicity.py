"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

The CRF tags each word as clean or toxic based on the word, its stems and the neighbouring tags.
It is trained on passages annotated with toxic spans. ``weak_labels`` derives such passages when only
document-level labels are available.
"""

from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from callfirst.filesystem import read_json, write_json
from callfirst.llm.adam import Adam
from callfirst.llm.batches import Batches, map_batches, ship_library, split_text_batches
from callfirst.llm.crf import forward_backward
from callfirst.llm.documents import text_or_empty, select_texts
from callfirst.llm.words import (
    FEATURE_SLICES,
    TokenizedTexts,
    decode_strings,
    encode_strings,
    split_words,
)

MAX_PASSAGES = 12_000
"""Maximum number of labelled passages used to fit the CRF."""

TOXICITY_THRESHOLD = 0.5

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

_BATCH_BYTES = 1 << 19
_NEGLIGIBLE_WEIGHT = 0.05
_PRIOR_LOG_ODDS = -4.0

_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "score": pa.float64(),
        "toxic_words": pa.float64(),
        "spans": SPANS_TYPE,
    }
)


@dataclass(frozen=True)
class Tagger:
    """A CRF model: the toxic tag's ``bias`` and ``weights`` by feature and value, plus the ``transitions`` scores."""

    bias: float
    weights: dict[str, dict[str, float]]
    transitions: list[list[float]]

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each token's marginal probability of being toxic, given its full text."""
        word_scores = np.full(len(words.distinct), self.bias)
        for feature, (values, weights) in zip(
            words.features(), self._tables, strict=True
        ):
            word_scores += weights[
                pc.index_in(feature, values).fill_null(-1).to_numpy()
            ]
        emissions = np.stack(
            [np.zeros(len(words.which)), word_scores.take(words.which)]
        )
        return forward_backward(
            emissions, np.array(self.transitions), words.firsts()
        ).marginals()[1]

    @cached_property
    def _tables(self) -> list[tuple[pa.Array, np.ndarray]]:
        """Return each feature's known values and weights, with a trailing zero weight for unseen values."""
        feature_weights = (self.weights[name] for name in FEATURE_SLICES)
        return [
            (encode_strings(list(weights)), np.array([*weights.values(), 0.0]))
            for weights in feature_weights
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a model written by ``save``."""
        return cls(**read_json(spark, path))


def fit_tagger(
    passages: DataFrame,
    max_passages: int = MAX_PASSAGES,
    l2_penalty: float = 0.1,
    n_steps: int = 80,
) -> Tagger:
    """Fit an L2-regularised CRF on at most ``max_passages`` short ``text`` rows labelled with ``spans``.

    A word is toxic if it overlaps a code point span [``start``, ``end``). Null spans are ignored.
    If the training data has no words, the model tags every word as clean.
    """
    rows = (
        passages.select(text_or_empty(), "spans")
        .orderBy(xxhash64("text", "spans"))
        .limit(max_passages)
        .toArrow()
    )
    words = split_words(rows["text"].to_pylist())
    tags = _spans_to_tags(words, rows["spans"].to_pylist())
    encoded_features = {
        name: feature.dictionary_encode()
        for name, feature in zip(FEATURE_SLICES, words.features(), strict=True)
    }
    feature_codes = {
        name: encoded.indices.to_numpy() for name, encoded in encoded_features.items()
    }

    weights = {
        name: np.zeros(len(encoded.dictionary))
        for name, encoded in encoded_features.items()
    }
    weights |= {"bias": np.full(1, _PRIOR_LOG_ODDS), "transitions": np.zeros((3, 2))}
    optimiser = Adam(weights, rate=0.4, steps=n_steps)
    for _ in range(n_steps if len(tags) else 0):
        gradients = compute_nll_gradients(weights, feature_codes, words, tags)
        optimiser.step(
            {
                name: gradient + l2_penalty * weights[name] * (name != "bias")
                for name, gradient in gradients.items()
            }
        )

    def prune_weights(name: str) -> dict[str, float]:
        retained = np.flatnonzero(np.abs(weights[name]) > _NEGLIGIBLE_WEIGHT)
        return dict(
            zip(
                decode_strings(encoded_features[name].dictionary.take(retained)),
                weights[name][retained].tolist(),
                strict=True,
            )
        )

    return Tagger(
        weights["bias"].item(),
        {name: prune_weights(name) for name in FEATURE_SLICES},
        weights["transitions"].tolist(),
    )


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score``, ``toxic_words`` (expected count) and ``spans`` for each row.

    The score is the maximum marginal probability that a word is toxic, so length alone never raises it.
    Spans are the code point ranges [``start``, ``end``) of consecutive words at or above ``TOXICITY_THRESHOLD``.

    Null texts and texts without words score 0 and have no spans. Each text is scored as one sequence,
    regardless of length. Duplicate rows and null ids are scored normally. Empty input gives empty output.
    Other columns are ignored.
    """
    return map_batches(
        select_texts(docs), partial(_score_batches, tagger), _SCORE_SCHEMA
    )


def drop_toxic_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``TOXICITY_THRESHOLD``, preserving all columns.

    The filter depends only on each row's text, so it needs no shuffle and duplicate rows get the same result.
    """

    def compute_scores(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(_score_texts(tagger, batch["text"])[0] for batch in batches),
                ]
            )
        )

    ship_library(docs.sparkSession)
    return docs.filter(
        arrow_udf(compute_scores, "double")(text_or_empty()) < TOXICITY_THRESHOLD
    )


def compute_nll_gradients(
    weights: dict[str, np.ndarray],
    feature_codes: dict[str, np.ndarray],
    words: TokenizedTexts,
    tags: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the gradient of the negative log-likelihood as expected minus observed feature counts."""
    toxic_scores = sum(
        (weights[name][codes] for name, codes in feature_codes.items()), weights["bias"]
    )[words.which]
    text_starts = words.firsts()
    posterior = forward_backward(
        np.stack([np.zeros_like(toxic_scores), toxic_scores]),
        weights["transitions"],
        text_starts,
    )
    marginals = posterior.marginals()
    has_previous = np.ones(len(tags), bool)
    has_previous[text_starts] = False
    expected = np.vstack(
        [
            posterior.pair_marginals() @ has_previous[1:].astype(float),
            marginals[:, text_starts].sum(1),
        ]
    )
    observed = np.bincount(
        2 * np.where(has_previous, np.roll(tags, 1), 2) + tags, minlength=6
    ).reshape(3, 2)
    word_gradients = np.bincount(words.which, marginals[1] - tags)
    feature_gradients = {
        name: np.bincount(codes, word_gradients)
        for name, codes in feature_codes.items()
    }
    return feature_gradients | {
        "bias": word_gradients.sum(keepdims=True),
        "transitions": expected - observed,
    }


def _spans_to_tags(words: TokenizedTexts, spans: list[list[dict] | None]) -> np.ndarray:
    tags = np.zeros(len(words.which), np.int64)
    for text_index, text_spans in enumerate(spans):
        token_slice = slice(*words.bounds[text_index : text_index + 2])
        for span in filter(
            lambda span: span and None not in span.values(), text_spans or ()
        ):
            tags[token_slice] |= (words.starts[token_slice] < span["end"]) & (
                words.ends[token_slice] > span["start"]
            )
    return tags


def _score_batches(tagger: Tagger, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        yield pa.record_batch(
            [batch["doc_id"], batch["text_hash"], *_score_texts(tagger, batch["text"])],
            _SCORE_SCHEMA,
        )


def _score_texts(
    tagger: Tagger, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's score, expected toxic word count and toxic spans."""
    words = split_words(texts.to_pylist())
    toxic_probs = tagger.marginals(words)
    scores = np.zeros(len(texts))
    expected_counts = np.zeros(len(texts))
    has_words = np.diff(words.bounds) > 0
    scores[has_words] = np.maximum.reduceat(toxic_probs, words.firsts())
    expected_counts[has_words] = np.add.reduceat(toxic_probs, words.firsts())
    return (
        scores,
        expected_counts,
        _tokens_to_spans(words, np.flatnonzero(toxic_probs >= TOXICITY_THRESHOLD)),
    )


def _tokens_to_spans(words: TokenizedTexts, token_indices: np.ndarray) -> pa.Array:
    """Merge consecutive ``token_indices`` into spans and return the span offsets for each text."""
    # Shift by the text index to leave a gap between texts, so that spans never cross a text boundary.
    positions = token_indices + np.searchsorted(words.bounds, token_indices, "right")
    first_tokens = token_indices[np.diff(positions, prepend=-1) != 1]
    last_tokens = token_indices[np.diff(positions, append=-1) != 1]
    offsets = [
        pa.array(words.starts[first_tokens], pa.int32()),
        pa.array(words.ends[last_tokens], pa.int32()),
    ]
    spans = pa.StructArray.from_arrays(offsets, type=SPANS_TYPE.value_type)
    return pa.ListArray.from_arrays(np.searchsorted(first_tokens, words.bounds), spans)
