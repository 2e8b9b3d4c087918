"""Derive span-labelled training passages from document-level toxicity labels.

A marker is a word or stem that occurs almost exclusively in toxic documents. Markers are selected greedily,
favouring those in toxic documents that earlier markers do not cover. Near-duplicates count as one document,
so that a harmless rare word does not become a marker merely because a toxic text was posted many times.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, flatten, size, xxhash64

from callfirst.llm.batches import (
    Batches,
    rows_to_batches,
    map_batches,
    split_text_batches,
)
from callfirst.llm.documents import document_id, text_hash, text_or_empty
from callfirst.llm.simhash import simhash
from callfirst.llm.toxicity import MAX_PASSAGES, SPANS_TYPE
from callfirst.llm.words import FEATURE_SLICES, decode_strings, split_words
from callfirst.plans.scratch import stage

MAX_DOCUMENTS = 20_000
"""Maximum number of labelled documents sampled for markers and passages. Each class gets half of this limit."""

PASSAGES_PER_TEXT = 8
"""Maximum number of passages per labelled document, sampled from anywhere in the text."""

MIN_PRECISION = 0.9

MIN_LIKELIHOOD_RATIO = 300
"""Minimum likelihood ratio of a marker's document labels under the toxic versus the harmless hypothesis."""

_PASSAGE_WORDS = 16
_MIN_UNEXPLAINED_FRACTION = 0.5
# About three in a million pairs of unrelated texts have SimHashes within this Hamming distance.
_NEAR_DUPLICATE_DISTANCE = 14
_EPSILON = 1e-6

_FINGERPRINT_SCHEMA = pa.schema({"text_hash": pa.int64(), "fingerprint": pa.int64()})
_FEATURE_COUNT_SCHEMA = pa.schema(
    {
        "feature": pa.int32(),
        "value": pa.binary(),
        "clean": pa.int64(),
        "toxic_weight": pa.float64(),
        "toxic_texts": pa.list_(pa.int64()),
    }
)
_PASSAGE_SCHEMA = pa.schema(
    {"turn": pa.int32(), "text": pa.string(), "spans": SPANS_TYPE}
)


def build_labelled_passages(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
    passages_per_text: int = PASSAGES_PER_TEXT,
) -> DataFrame:
    """Build at most ``max_passages`` rows of ``text`` and toxic ``spans`` from ``labels`` (``doc_id``, ``toxic``).

    Labels with a null in either column are ignored. Documents and texts with multiple labels are
    deduplicated and treated as toxic if any label is toxic. If several texts share an id, the last in
    sort order is used. The result is empty if there are no labelled documents.
    """
    doc_labels = labels.select(
        document_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic_labels, clean_labels = (
        doc_labels.filter(condition)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents // 2)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_docs = docs.select(document_id(), text_or_empty()).join(
        broadcast(toxic_labels.union(clean_labels)), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = stage(
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select("*", text_hash()),
        "labelled",
    )

    markers = _select_markers(sample)
    passages = stage(
        map_batches(
            sample,
            partial(_extract_passages, markers, passages_per_text),
            _PASSAGE_SCHEMA,
        ),
        "passages",
    )
    positives, negatives = (
        passages.filter(condition)
        .orderBy("turn", xxhash64("text"))
        .limit(max_passages // 2)
        for condition in ("size(spans) > 0", "size(spans) = 0")
    )
    return positives.union(negatives).drop("turn")


def _select_markers(sample: DataFrame) -> pa.Table:
    """Score every word and stem in ``sample`` and select markers from those with sufficient evidence.

    Evidence is the log-likelihood ratio between two hypotheses: documents containing the word are toxic
    with probability ``MIN_PRECISION``, or at the base rate. It can only decrease as markers are selected,
    so candidates that start below the threshold are safe to prune.
    """
    hashes, weights = _compute_toxic_weights(sample)
    if not len(hashes):
        return _FEATURE_COUNT_SCHEMA.empty_table()
    base_rate = min(len(hashes) / sample.count(), 0.5)
    toxic_log_ratio = math.log(MIN_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - base_rate) / (1 - MIN_PRECISION))
    feature_stats = (
        map_batches(
            sample, partial(_count_features, hashes, weights), _FEATURE_COUNT_SCHEMA
        )
        .groupBy("feature", "value")
        .agg(
            F.sum("clean").alias("clean"),
            (
                F.sum("toxic_weight") * toxic_log_ratio
                - F.sum("clean") * clean_log_ratio
            ).alias("evidence"),
            flatten(collect_list("toxic_texts")).alias("toxic_texts"),
        )
        .withColumn("toxic", size("toxic_texts"))
        .filter(f"toxic > 1 AND toxic >= {MIN_PRECISION} * (toxic + clean)")
        .filter(col("evidence") >= math.log(MIN_LIKELIHOOD_RATIO) - _EPSILON)
    )
    sort_keys = [
        ("toxic", "descending"),
        ("feature", "ascending"),
        ("value", "ascending"),
    ]
    candidates = feature_stats.toArrow().sort_by(sort_keys).combine_chunks()
    if not len(candidates):
        return candidates
    return candidates.take(
        _select_significant_candidates(
            candidates,
            weights * toxic_log_ratio,
            candidates["clean"].to_numpy() * clean_log_ratio,
        )
    )


def _compute_toxic_weights(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted toxic text hashes and their weights: 1 / near-duplicate count, including the text itself."""
    toxic_rows = (
        map_batches(sample.filter("toxic"), _fingerprint_texts, _FINGERPRINT_SCHEMA)
        .toArrow()
        .sort_by("text_hash")
    )
    # Do not deduplicate: near-duplicates of a long text often share a fingerprint, and each must be counted.
    fingerprints = toxic_rows["fingerprint"].to_numpy().view(np.uint64)
    duplicate_counts = [
        np.count_nonzero(
            np.bitwise_count(fingerprints ^ fingerprint) <= _NEAR_DUPLICATE_DISTANCE
        )
        for fingerprint in fingerprints
    ]
    return toxic_rows["text_hash"].to_numpy(), 1 / np.array(duplicate_counts)


def _select_significant_candidates(
    candidates: pa.Table, support: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Greedily select candidates that reach ``MIN_LIKELIHOOD_RATIO`` and return their indices.

    A candidate's evidence is the total ``support`` of the toxic texts containing it, minus its entry in
    ``penalties``. A text is down-weighted for each selected marker it contains.
    """
    candidate_indices = pc.list_parent_indices(candidates["toxic_texts"]).to_numpy()
    text_indices = pc.list_flatten(candidates["toxic_texts"]).to_numpy()
    support = support.copy()
    values = decode_strings(candidates["value"])
    toxic_counts = candidates["toxic"].to_numpy()
    selected = []
    is_redundant = np.zeros(len(values), bool)
    while True:
        evidence = np.bincount(candidate_indices, support[text_indices]) - penalties
        evidence[is_redundant] = -np.inf
        best = int(evidence.round(9).argmax())
        if evidence[best] < math.log(MIN_LIKELIHOOD_RATIO):
            return np.array(selected, np.int64)
        selected.append(best)
        is_stem = candidates["feature"][best].as_py() > 0
        is_redundant |= [is_stem and value.startswith(values[best]) for value in values]
        is_redundant |= np.array(
            [values[best].startswith(value) for value in values]
        ) & (toxic_counts == toxic_counts[best])
        support[text_indices[candidate_indices == best]] *= _MIN_UNEXPLAINED_FRACTION


def _fingerprint_texts(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        fingerprints = [
            simhash(text) for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch([batch["text_hash"], fingerprints], _FINGERPRINT_SCHEMA)


def _count_features(
    hashes: np.ndarray, weights: np.ndarray, batches: Batches
) -> Batches:
    """Yield per-batch stats for each feature value: clean text count, toxic weight and toxic text indices into ``hashes``."""
    for batch in split_text_batches(batches):
        words = split_words(batch["text"].to_pylist())
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        token_text_indices = words.texts()
        hash_indices = np.searchsorted(hashes, batch["text_hash"].to_numpy())
        for feature_index, feature in enumerate(words.features()):
            encoded = feature.dictionary_encode()
            n_values = len(encoded.dictionary)
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[words.which] * len(batch)
                + token_text_indices
            )
            value_indices, text_indices = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(batch)
            )
            toxic_mask = is_toxic[text_indices]
            offsets = np.searchsorted(
                value_indices[toxic_mask], np.arange(n_values + 1)
            )
            toxic_indices = hash_indices[text_indices[toxic_mask]]
            toxic_columns = [
                np.bincount(
                    value_indices[toxic_mask], weights[toxic_indices], n_values
                ),
                pa.ListArray.from_arrays(offsets, toxic_indices),
            ]
            clean_counts = np.bincount(value_indices[~toxic_mask], minlength=n_values)
            yield pa.record_batch(
                [
                    np.full(n_values, feature_index),
                    encoded.dictionary,
                    clean_counts,
                    *toxic_columns,
                ],
                _FEATURE_COUNT_SCHEMA,
            )


def _extract_passages(markers: pa.Table, per_text: int, batches: Batches) -> Batches:
    """Sample up to ``per_text`` passages with markers from each text, or any passages from a clean text without markers."""
    marker_values = [
        markers.filter(pc.field("feature") == i)["value"].cast(pa.large_binary())
        for i in range(len(FEATURE_SLICES))
    ]

    def iter_passages(batch: pa.RecordBatch) -> Iterator[dict]:
        words = split_words(batch["text"].to_pylist())
        matches = [
            mask.to_numpy(zero_copy_only=False)
            for mask in map(pc.is_in, words.features(), marker_values)
        ]
        is_marker = np.any(matches, 0)[words.which]
        for row, start, stop in zip(
            batch.to_pylist(), words.bounds[:-1], words.bounds[1:], strict=True
        ):
            passage_starts = np.arange(start, stop, _PASSAGE_WORDS)
            starts_with_marker = passage_starts[
                np.unique(np.flatnonzero(is_marker[start:stop]) // _PASSAGE_WORDS)
            ]
            # Markers in clean texts are hard negatives, the most informative counter-examples.
            passage_starts = (
                starts_with_marker
                if row["toxic"] or len(starts_with_marker)
                else passage_starts
            )
            shuffled_starts = np.random.default_rng(abs(row["text_hash"])).permutation(
                passage_starts
            )
            for rank, passage_start in enumerate(shuffled_starts[:per_text]):
                tokens = np.arange(
                    passage_start, min(passage_start + _PASSAGE_WORDS, stop)
                )
                char_offset = words.starts[passage_start]
                toxic_tokens = tokens[is_marker[tokens] & row["toxic"]]
                spans = list(
                    zip(
                        words.starts[toxic_tokens] - char_offset,
                        words.ends[toxic_tokens] - char_offset,
                        strict=True,
                    )
                )
                yield {
                    "turn": rank,
                    "text": row["text"][char_offset : words.ends[tokens[-1]]],
                    "spans": spans,
                }

    for batch in split_text_batches(batches):
        yield from rows_to_batches(
            iter_passages(batch), _PASSAGE_SCHEMA, lambda passage: len(passage["text"])
        )
