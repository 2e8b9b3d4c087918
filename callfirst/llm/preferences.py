"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is the prompt, which is rendered and encoded once. The remaining turns on each
side form its completion, with a loss mask that is 1 for assistant tokens.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    size,
    spark_partition_id,
    struct,
    when,
)

from callfirst.llm.batches import Batches, rows_to_batches, map_batches, iter_rows
from callfirst.llm.documents import text_or_empty
from callfirst.llm.tokens import encoder_for, resolve_vocabulary_path
from callfirst.plans.frames import union_with_label
from callfirst.plans.running import with_row_numbers
from callfirst.plans.scratch import stage
from callfirst.plans.skew import lookup_join

TURNS_PER_ROW = 2_048
"""Longer conversations are split across rows so that no task has to hold one entirely in memory."""

_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)
_PAIRS_PER_BATCH = 256

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "status": pa.string(),
        "prompt_turns": pa.int32(),
    }
    | dict.fromkeys(_PARTS, pa.string())
    | {f"{part}_ids": pa.list_(pa.int32()) for part in _PARTS}
    | {f"{side}_mask": pa.list_(pa.int8()) for side in _SIDES}
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``header`` formatted with the role, then the text, then token ``end_id`` (rendered as ``end_text``)."""

    header: str = "<|{role}|>\n"
    end_text: str = "<|endoftext|>"
    end_id: int = 50256
    learnt_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build a training example per ``conv_id`` from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``prompt_turns``, the ``prompt``, ``chosen`` and ``rejected`` texts, their ``_ids``, and a
    ``_mask`` for each completion. ``status`` is ``ok`` or the reason the pair has no training signal: ``identical``,
    or ``no_answer`` if a completion has no assistant turn. ``segment`` is 0 unless a pair has more than
    ``turns_per_row`` turns; concatenating its segments in order then gives the full example.

    Turns are compared by position, role and text, and sorted by ``turn`` (nulls last), then role and text.
    Duplicate rows are kept as repeated turns. Null roles become ``unknown``, null texts become empty, and
    text is never truncated. A literal end token in the text is encoded as ordinary text. Null ids form one
    conversation, and a missing side is treated as empty. Empty input returns an empty result. Other columns are ignored.
    """
    turns = union_with_label(
        {"chosen": _normalize_turns(chosen), "rejected": _normalize_turns(rejected)},
        "side",
    )
    turn_counts = turns.groupBy("pair", "side").count()
    long_pairs = stage(
        turn_counts.filter(col("count") > turns_per_row).select("pair").distinct(),
        "long-pairs",
    )

    short_pairs = _build_segments(
        turns.join(long_pairs, "pair", "left_anti").withColumn(
            "segment", lit(0).cast("long")
        )
    )
    examples = _split_prompt_and_completions(short_pairs, col("shared")).withColumn(
        "status", _status_expr(template, lambda flag: flag)
    )
    if not long_pairs.isEmpty():
        examples = examples.unionByName(
            _split_long_conversations(
                turns.join(long_pairs, "pair", "left_semi"), template, turns_per_row
            )
        )
    render_input = examples.select("pair.conv_id", "segment", "status", *_PARTS)
    return map_batches(
        render_input,
        partial(_render_examples, template, resolve_vocabulary_path(vocabulary)),
        _EXAMPLE_SCHEMA,
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    turn = col("turn").cast("long")
    message = struct(
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        text_or_empty(),
    )
    return conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct(col("conv_id").cast("long").alias("conv_id")).alias("pair"),
        struct(
            turn.isNull().alias("unnumbered"),
            turn.alias("turn"),
            message.alias("message"),
        ).alias("entry"),
    )


def _build_segments(turns: DataFrame) -> DataFrame:
    """Aggregate both sides' messages per pair and segment, with their common prefix length as ``shared``."""
    sides = (
        expr(
            f"sort_array(collect_list(if(side = '{side}', entry, NULL))).message AS {side}"
        )
        for side in _SIDES
    )
    first_difference = "array_position(array_append(zip_with(chosen, rejected, (a, b) -> a <=> b), false), false)"
    return (
        turns.groupBy("pair", "segment")
        .agg(*sides)
        .withColumn("shared", expr(f"int({first_difference} - 1)"))
    )


def _split_prompt_and_completions(
    segments: DataFrame, prompt_turns: Column
) -> DataFrame:
    completions = (
        F.slice(side, prompt_turns + 1, size(side)).alias(side) for side in _SIDES
    )
    return segments.select(
        "pair",
        "segment",
        F.slice("chosen", lit(1), prompt_turns).alias("prompt"),
        *completions,
    )


def _split_long_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Split long pairs into segments and compare each one. The prompt ends in the first segment where the sides differ."""
    numbered = with_row_numbers(
        turns.withColumn("origin", spark_partition_id()),
        ["pair", "side"],
        ["entry", "origin"],
    )
    segments = stage(
        _build_segments(
            numbered.withColumn("segment", expr(f"(row_no - 1) DIV {turns_per_row}"))
        ),
        "segments",
    )
    sides_differ = col("shared") < greatest(*map(size, _SIDES))
    first_diffs = segments.groupBy("pair").agg(
        F.min(when(sides_differ, col("segment"))).alias("fork")
    )
    examples = stage(
        _split_prompt_and_completions(
            lookup_join(segments, first_diffs, ["pair"]),
            expr("if(segment > fork, 0, shared)"),
        ),
        "segments",
    )
    return lookup_join(
        examples,
        examples.groupBy("pair").agg(_status_expr(template, bool_or).alias("status")),
        ["pair"],
    )


def _status_expr(
    template: ChatTemplate, any_segment: Callable[[Column], Column]
) -> Column:
    """Build the status column. ``any_segment`` aggregates a per-segment condition over the whole pair."""
    sides_differ = any_segment(size("chosen") + size("rejected") > 0)
    chosen_has_answer, rejected_has_answer = (
        any_segment(array_contains(f"{side}.role", template.learnt_role))
        for side in _SIDES
    )
    return (
        when(~sides_differ, "identical")
        .when(chosen_has_answer & rejected_has_answer, "ok")
        .otherwise("no_answer")
    )


def _render_examples(
    template: ChatTemplate, vocabulary: str, batches: Batches
) -> Batches:
    def iter_examples() -> Iterator[dict]:
        for pairs in itertools.batched(iter_rows(batches), _PAIRS_PER_BATCH):
            turns = [turn for pair in pairs for part in _PARTS for turn in pair[part]]
            _encode_turns(turns, template, vocabulary)
            for pair in pairs:
                example = pair | {"prompt_turns": len(pair["prompt"])}
                for part in _PARTS:
                    example[part] = "".join(turn["rendered"] for turn in pair[part])
                    for name, dtype in (("ids", np.int32), ("mask", np.int8)):
                        example[f"{part}_{name}"] = np.concatenate(
                            [np.empty(0, dtype), *(t[name] for t in pair[part])]
                        )
                yield example

    return rows_to_batches(
        iter_examples(),
        _EXAMPLE_SCHEMA,
        lambda example: 4 * sum(len(example[part]) for part in _PARTS),
    )


def _encode_turns(turns: list[dict], template: ChatTemplate, vocabulary: str) -> None:
    """Add ``rendered``, ``ids`` and ``mask`` in place. Header and text are encoded separately, so no token spans both."""
    encoder = encoder_for(vocabulary, literal_specials=True)
    headers = [template.header.format(role=turn["role"]) for turn in turns]
    bodies = [turn["text"] for turn in turns]
    header_ids, header_offsets = encoder.encode(pa.array(headers, pa.large_string()))
    body_ids, body_offsets = encoder.encode(
        pa.array(bodies, pa.large_string()), template.end_id
    )
    for i, turn in enumerate(turns):
        header = header_ids[header_offsets[i] : header_offsets[i + 1]]
        body = body_ids[body_offsets[i] : body_offsets[i + 1]]
        turn["rendered"] = headers[i] + bodies[i] + template.end_text
        turn["ids"] = np.concatenate([header, body]).astype(np.int32)
        turn["mask"] = np.zeros(len(turn["ids"]), np.int8)
        turn["mask"][len(header) :] = turn["role"] == template.learnt_role
