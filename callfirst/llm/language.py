"""Language identification using a bidirectional GRU over UTF-8 bytes.

The network classifies each byte, and the per-byte probabilities are mean-pooled per document.
Each text is split into equal-length windows that are processed in both directions. This matches the
training context and lets each array operation process hundreds of windows, regardless of text length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from callfirst.filesystem import read_json, write_json
from callfirst.llm import gru
from callfirst.llm.adam import Adam
from callfirst.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    split_text_batches,
    get_utf8_buffers,
)
from callfirst.llm.documents import document_id, text_or_empty, select_texts

UNDETERMINED = "und"

MAX_TRAINING_ROWS = 20_000
"""Maximum number of labelled documents sampled for training, with one excerpt per document."""

EXCERPT_CHARS = 1_000
"""Length of each training excerpt in characters. Excerpts start at a random offset in the text."""

MAX_LANGUAGES = 2_000
WINDOW_BYTES = 128

_WINDOWS_PER_UPDATE = 64
_WINDOWS_PER_PASS = 768

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})
_PREDICTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model: its language labels and GRU weights."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        weights = {name: value.tolist() for name, value in self.weights.items()}
        write_json(spark, path, {"languages": self.languages, "weights": weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model from a JSON file written by ``save``."""
        model_data = read_json(spark, path)
        weights = {
            name: np.array(value, np.float32)
            for name, value in model_data["weights"].items()
        }
        return cls(tuple(model_data["languages"]), weights)


def fit_language_model(
    docs_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
    hidden_size: int = 12,
    updates: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` using a sample of at most ``max_rows`` rows, balanced across languages.

    Rows with a null language or no letters are excluded. If no rows remain, the model has no
    languages. Increase ``hidden_size`` and ``updates`` for more than a dozen languages.
    """
    labelled_df = docs_df.select(
        document_id(), text_or_empty(), col("lang").cast("string")
    ).dropna(subset="lang")
    sample = _sample_excerpts(labelled_df, max_rows, excerpt_chars, seed)
    if not len(sample):
        return LanguageModel((), {})
    languages, row_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = get_utf8_buffers(sample["text"].combine_chunks())
    indices_by_label = np.argsort(row_labels, kind="stable")
    label_offsets = lengths_to_offsets(np.bincount(row_labels))

    rng = np.random.default_rng(seed)
    weights = gru.init_weights(len(languages), hidden_size, hidden_size, rng)
    optimiser = Adam(weights, rate=0.03, steps=updates)
    for _ in range(updates):
        labels = rng.integers(len(languages), size=_WINDOWS_PER_UPDATE)
        row_indices = indices_by_label[
            rng.integers(label_offsets[labels], label_offsets[labels + 1])
        ]
        # Vary the window length so the model also handles texts of only a few words.
        lengths = np.minimum(
            offsets[row_indices + 1] - offsets[row_indices],
            rng.integers(8, WINDOW_BYTES + 1),
        )
        starts = rng.integers(
            offsets[row_indices], offsets[row_indices + 1] - lengths + 1
        )
        optimiser.step(
            gru.compute_loss_and_gradients(
                weights, _pad_windows(data, starts, lengths), labels
            )[1]
        )
    return LanguageModel(tuple(languages), weights)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, with_spans: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, predicted language (``lang_pred``) and probability (``score``).

    ``with_spans`` adds a ``spans`` column of code point ranges [``start``, ``end``), each with a single ``lang``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Long texts are not truncated. Ties go to the first language in alphabetical order.
    Duplicate rows and null IDs are preserved, empty input returns no rows, and other columns are
    ignored.
    """
    schema = (
        _PREDICTION_SCHEMA.append(pa.field("spans", pa.list_(_SPAN_TYPE)))
        if with_spans
        else _PREDICTION_SCHEMA
    )
    return map_batches(
        select_texts(docs_df), partial(_predict_batches, model, schema), schema
    )


def _sample_excerpts(
    labelled_df: DataFrame, max_rows: int, excerpt_chars: int, seed: int
) -> pa.Table:
    language_counts = (
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot be a column of languages."
        )
    if not language_counts:
        return pa.table({})
    language_row_count = create_map(
        *(lit(value) for row in language_counts for value in row)
    )[col("lang")]
    sample_hash = pmod(xxhash64(lit(seed), "doc_id", "text"), 1 << 40)
    start = sample_hash % greatest(length("text") - excerpt_chars + 1, lit(1)) + 1
    # Estimate each row's rank within its language. Ordering by rank then interleaves the languages.
    quota = _per_language_quota([count for _, count in language_counts], max_rows)
    ranked_df = labelled_df.withColumn(
        "rank", sample_hash / (1 << 40) * language_row_count
    ).filter(col("rank") < quota)
    excerpts_df = ranked_df.filter(col("text").rlike(r"\p{L}")).select(
        "rank",
        "lang",
        substring("text", start.cast("int"), excerpt_chars).alias("text"),
    )
    return excerpts_df.orderBy("rank", "lang", "text").limit(max_rows).toArrow()


def _per_language_quota(counts: list[int], row_budget: int) -> float:
    """Return the per-language row cap that fills ``row_budget``. Languages below the cap contribute all their rows."""
    for i, count in enumerate(sorted(counts)):
        if count >= (quota := row_budget / (len(counts) - i)):
            break
        row_budget -= count
    return quota


def _pad_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(lengths.max())[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.int16(gru.PAD),
    )


def _predict_batches(
    model: LanguageModel, schema: pa.Schema, batches: Batches
) -> Batches:
    label_names = pa.array([*model.languages, UNDETERMINED])
    for batch in split_text_batches(batches):
        data, offsets = get_utf8_buffers(batch["text"])
        byte_labels = np.zeros(len(data), np.int16) if "spans" in schema.names else None
        probabilities = (
            _mean_pool_probabilities(model, data, offsets, byte_labels)
            if model.languages
            else np.zeros((len(batch), 1))
        )
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter, probabilities.argmax(1), len(model.languages)
        )
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            label_names.take(predictions),
            probabilities.max(1).clip(0, 1) * has_letter,
        ]
        if byte_labels is not None:
            columns.append(
                _build_language_spans(data, offsets, byte_labels, label_names)
            )
        yield pa.record_batch(columns, schema)


def _mean_pool_probabilities(
    model: LanguageModel,
    data: np.ndarray,
    offsets: np.ndarray,
    byte_labels: np.ndarray | None,
) -> np.ndarray:
    """Return each text's mean label probabilities. If given, fill ``byte_labels`` in place with per-byte predictions."""
    text_lengths = np.diff(offsets)
    num_windows = -(-text_lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(text_lengths)), num_windows)
    window_indices = concat_ranges(np.zeros_like(text_lengths), num_windows)
    starts = (
        offsets[text_indices]
        + text_lengths[text_indices] * window_indices // num_windows[text_indices]
    )
    lengths = np.diff(starts, append=len(data))

    probability_sums = np.zeros((len(text_lengths), len(model.languages)))
    indices_by_length = np.argsort(lengths, kind="stable")
    for batch_start in range(0, len(indices_by_length), _WINDOWS_PER_PASS):
        batch_indices = indices_by_length[batch_start : batch_start + _WINDOWS_PER_PASS]
        batch = _pad_windows(data, starts[batch_indices], lengths[batch_indices])
        probabilities = gru.predict_probabilities(model.weights, batch)
        np.add.at(probability_sums, text_indices[batch_indices], probabilities.sum(0).T)
        if byte_labels is not None:
            byte_labels[
                concat_ranges(starts[batch_indices], lengths[batch_indices])
            ] = probabilities.argmax(1).T[batch.T != gru.PAD]
    return probability_sums / np.maximum(text_lengths, 1)[:, None]


def _build_language_spans(
    data: np.ndarray, offsets: np.ndarray, byte_labels: np.ndarray, names: pa.Array
) -> pa.Array:
    """Group consecutive code points into language spans, using the label of each code point's first byte."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    labels = byte_labels[char_starts]
    char_offsets = np.searchsorted(char_starts, offsets)
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, char_offsets)
    span_offsets = np.searchsorted(boundaries, char_offsets)
    text_starts = np.repeat(char_offsets[:-1], np.diff(span_offsets))
    fields = [
        pa.array(boundaries[:-1] - text_starts, pa.int32()),
        pa.array(boundaries[1:] - text_starts, pa.int32()),
    ]
    spans = pa.StructArray.from_arrays(
        [*fields, names.take(labels[boundaries[:-1]])], type=_SPAN_TYPE
    )
    return pa.ListArray.from_arrays(span_offsets, spans)
