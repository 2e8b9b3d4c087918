"""The document schema shared by all operators, and helpers to join their results back to the full rows.

A document is a row with ``doc_id`` and ``text``. Null text is treated as empty. Operators select these
columns first to avoid column name collisions. Ids may be null or duplicated, so results also include
``text_hash`` to distinguish rows that share an id. When the smallest id is kept, nulls sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from callfirst.functions.text import quoted
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import repartition_if_small
from callfirst.plans.skew import lookup_join


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return ``col_name`` cast to string, with nulls replaced by the empty string."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def text_hash() -> Column:
    """Return a 64-bit hash of the text, used to distinguish rows that share an id."""
    return xxhash64(text_or_empty()).alias("text_hash")


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` and ``extra_cols``, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        docs_df.select(document_id(), text_hash(), text_or_empty(), *extra_cols)
    )


def select_matching_rows(
    docs_df: DataFrame, selected_df: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return one matching row of ``docs_df``, with all its columns, for each row of ``selected_df``.

    The join is null-safe, on ``doc_id``, ``text_hash`` and the ``also_by`` columns.
    ``docs_df`` is deduplicated on this join key before the shuffle.
    """
    extra_keys = [col(name).cast("string") for name in also_by]
    # Use an identical key type on both sides so the join reuses the window's partitioning.
    key_type = f"struct<{', '.join(['doc_id: long', 'text_hash: long', *(f'{name}: string' for name in also_by)])}>"
    keyed_df = docs_df.select(
        struct(document_id(), text_hash(), *extra_keys).cast(key_type).alias("key"),
        to_json(
            struct(*(quoted(name) for name in docs_df.columns if name != "text"))
        ).alias("tie"),
        struct("*").alias("row"),
    )
    deduplicated_df = keyed_df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("tie"))
    ).filter("rank = 1")
    selected_keys_df = stage(
        selected_df.select(
            struct("doc_id", "text_hash", *extra_keys).cast(key_type).alias("key")
        ),
        "chosen",
    )
    return lookup_join(selected_keys_df, deduplicated_df, ["key"]).select("row.*")
