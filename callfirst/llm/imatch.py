"""I-Match document fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

Very common terms carry little information and very rare ones are mostly noise, so the lexicon is limited
to an inverse document frequency (IDF) range. A signature is the hash of a document's sorted, distinct
lexicon terms. Changing a single term changes the signature, so additional signatures use progressively
smaller random subsets of the lexicon. The more terms two texts share, the more of their signatures match.

The implementation uses only built-in Spark expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    broadcast,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    first,
    getbit,
    greatest,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from callfirst.functions.text import quoted
from callfirst.llm.documents import text_or_empty
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import repartition_if_small

IDF_BAND = (math.log(10), math.log(20_000))
"""Default IDF range: terms that occur in at most 1 in 10 documents and at least 1 in 20,000."""

NUM_SIGNATURES = 24

LEXICON_THINNING_RATE = 0.8
"""Expected size of each signature's lexicon subset, as a fraction of the previous one."""

MAX_BROADCAST_TERMS = 2_000_000
"""Broadcast threshold for the lexicon (32 MB of hashes and codes). Larger lexicons use a shuffle join."""

_SIGNATURE_DIGITS = 16
_EMPTY_SIGNATURE = "0" * _SIGNATURE_DIGITS


@dataclass(frozen=True)
class Lexicon:
    """A lookup table of ``size`` terms. ``signatures`` is the number of signatures per fingerprint.

    ``term`` is the term's 64-bit hash. ``code`` combines the upper 32 bits of that hash with a bitmask
    in the lower 32 bits, where bit n is set if the term belongs to the subset for signature n.
    """

    terms: DataFrame
    size: int
    signatures: int


def build_lexicon(
    docs_df: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    num_signatures: int = NUM_SIGNATURES,
) -> Lexicon:
    """Build a lexicon of the terms in ``text`` whose IDF falls within ``idf_band`` (inclusive).

    IDF is ln(total rows / rows containing the term). A term is a lowercased run of letters, marks and
    digits. All rows are counted, including duplicates and null texts. Empty input gives an empty lexicon.
    """
    if not 1 <= num_signatures <= 32:
        raise ValueError("A fingerprint has 1 to 32 signatures.")
    texts_df = repartition_if_small(docs_df.select(text_or_empty()))
    words_df = texts_df.select(explode(_extract_terms(col("text"))).alias("word"))
    doc_freq_df = words_df.groupBy(xxhash64("word").alias("term")).count()
    min_idf, max_idf = idf_band
    idf = log(lit(docs_df.count()) / col("count"))
    subset_bit_exprs = (
        f"IF(shiftrightunsigned(xxhash64(term, {n}), 32) < {LEXICON_THINNING_RATE**n * 2**32}D, {1 << n}L, 0L)"
        for n in range(num_signatures)
    )
    code_expr = (
        f"shiftleft(shiftright(term, 32), 32) | {' | '.join(subset_bit_exprs)} AS code"
    )
    terms_df = stage(
        doc_freq_df.filter(idf.between(min_idf - 1e-12, max_idf + 1e-12)).selectExpr(
            "term", code_expr
        ),
        "lexicon",
    )
    return Lexicon(terms_df, terms_df.count(), num_signatures)


def compute_fingerprints(
    df: DataFrame,
    lexicon: Lexicon,
    text_cols: Mapping[str, str] | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``passthrough_cols`` and the I-Match ``fingerprint`` of ``text`` for each row.

    To fingerprint several columns at once, map output names to input columns in ``text_cols``.
    A fingerprint has 16 hex digits per signature, all zeros where a subset contains none of the
    text's terms. It depends only on the text and the lexicon. If the input is already partitioned by
    additional columns, pass them as ``partition_cols`` to retain them and avoid another shuffle.

    Null text is treated as empty. If a text has no lexicon terms, its first signature is the hash of
    the full text, so it matches only exact duplicates. Long texts are not truncated. Duplicate rows and
    nulls in ``passthrough_cols`` are preserved, empty input returns no rows, and other columns are ignored.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    text_exprs = [text_or_empty(name) for name in text_cols.values()]
    passthrough_struct = struct(*map(quoted, passthrough_cols))
    # Duplicate rows, however many, are collapsed and re-expanded only within their source partition.
    group_keys = {
        "row_hash": xxhash64(to_json(passthrough_struct), *text_exprs),
        "origin": spark_partition_id(),
    }
    partition_aliases = {f"place_{n}": name for n, name in enumerate(partition_cols)}
    group_keys |= {
        alias: col(quoted(name)) for alias, name in partition_aliases.items()
    }
    # An extra empty text guarantees one sentinel row per input row, regardless of the lexicon. Only the
    # sentinel carries the passthrough columns, which keeps the exploded term rows narrow.
    is_sentinel = col("text_no") == len(text_cols)
    words_df = df.select(
        *(value.alias(name) for name, value in group_keys.items()),
        struct(
            passthrough_struct.alias("kept"),
            array(*map(xxhash64, text_exprs)).alias("text_hashes"),
        ).alias("row"),
        posexplode(array(*text_exprs, lit(""))).alias("text_no", "text"),
    ).select(
        *group_keys,
        "row",
        "text_no",
        explode_outer(_extract_terms(col("text"))).alias("word"),
    )

    terms_df = (
        broadcast(lexicon.terms)
        if lexicon.size <= MAX_BROADCAST_TERMS
        else lexicon.terms
    )
    # Salt the join key for null words to avoid partition skew.
    join_key = when(col("word").isNull(), xxhash64(*group_keys)).otherwise(
        xxhash64("word")
    )
    joined_df = words_df.join(
        terms_df, (join_key == col("term")) & col("word").isNotNull(), "left"
    )
    text_indices = range(len(text_cols))
    sorted_terms = (
        expr(f"sort_array(collect_set(IF(text_no = {n}, code, NULL))) AS terms_{n}")
        for n in text_indices
    )
    aggregated_df = (
        joined_df.filter(is_sentinel | col("term").isNotNull())
        .withColumn("row", when(is_sentinel, col("row")))
        .groupBy(*group_keys)
        .agg(
            count("row").alias("copies"),
            first("row", ignorenulls=True).alias("row"),
            *sorted_terms,
        )
    )
    fingerprint_exprs = (
        _fingerprint_expr(
            col(f"terms_{n}"), col("row.text_hashes")[n], lexicon.signatures
        )
        for n in text_indices
    )
    fingerprints_df = aggregated_df.select(
        *partition_aliases,
        "row.kept",
        array(*fingerprint_exprs).alias("prints"),
        "copies",
    )
    expanded_df = fingerprints_df.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    )
    result_df = expanded_df.select(
        *partition_aliases, "kept.*", *(col("prints")[n] for n in text_indices)
    )
    return result_df.toDF(*partition_cols, *passthrough_cols, *text_cols)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty on both sides. Null if either input is null."""

    def split_signatures(fingerprint: Column) -> Column:
        return regexp_extract_all(fingerprint, lit(f".{{{_SIGNATURE_DIGITS}}}"), 0)

    comparisons = zip_with(
        split_signatures(left),
        split_signatures(right),
        lambda a, b: when(greatest(a, b) != _EMPTY_SIGNATURE, a == b),
    )
    match_flags = array_compact(comparisons)
    return try_divide(
        array_size(array_remove(match_flags, False)), array_size(match_flags)
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _fingerprint_expr(terms: Column, text_hash: Column, num_signatures: int) -> Column:
    def compute_signature(subset: Column, fallback: Column) -> Column:
        signature_hash = when(F.size(subset) > 0, xxhash64(subset)).otherwise(fallback)
        return lpad(lower(F.hex(signature_hash)), _SIGNATURE_DIGITS, "0")

    def filter_subset_terms(subset_index: Column) -> Column:
        return F.filter(terms, lambda code: getbit(code, subset_index).cast("boolean"))

    subsets = transform(
        lit(list(range(1, num_signatures))).cast("array<int>"), filter_subset_terms
    )
    subset_signatures = transform(
        subsets, lambda subset: compute_signature(subset, lit(0))
    )
    return concat(
        compute_signature(terms, text_hash), array_join(subset_signatures, "")
    )
